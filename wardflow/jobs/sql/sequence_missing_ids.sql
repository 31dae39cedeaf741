SELECT bronze_row_id, if(made_up, NULL, encounter_id) AS encounter_id, patient_id, encounter_date,
       made_up::INT AS needs_synth_id_flag, seq AS seq_for_patient_day, cnt AS cnt_for_patient_day
FROM $kept_rows
