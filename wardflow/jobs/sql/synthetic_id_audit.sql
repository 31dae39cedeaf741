SELECT bronze_row_id, encounter_id, patient_id, encounter_date, made_up::INT AS encounter_id_was_synthetic_flag,
       seq AS seq_for_patient_day, cnt AS cnt_for_patient_day
FROM $kept_rows
