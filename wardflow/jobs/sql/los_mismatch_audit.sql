SELECT encounter_id, admission_date, discharge_date, source_los, length_of_stay_days AS computed_los, flag_los_mismatch
FROM $audited_rows
WHERE valid
