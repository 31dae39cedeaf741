SELECT encounter_id, patient_id, admission_date, discharge_date, prev_discharge_date, gap_days, is_30d_readmission
FROM $stay_histories
