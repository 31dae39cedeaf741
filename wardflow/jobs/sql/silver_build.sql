SELECT encounter_id, patient_id, encounter_date, encounter_type, admission_date, discharge_date,
       department, primary_diagnosis, severity_level, is_admitted, length_of_stay_days
FROM $kept_rows
