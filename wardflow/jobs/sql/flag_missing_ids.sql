SELECT encounter_id, patient_id, encounter_date, admission_date, discharge_date,
       (encounter_id IS NULL)::INT AS needs_synth_id_flag
FROM $deduplicate
