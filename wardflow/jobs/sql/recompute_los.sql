SELECT encounter_id, admission_date, discharge_date, length_of_stay_days FROM $audited_rows WHERE valid
