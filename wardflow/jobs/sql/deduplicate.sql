SELECT min(bronze_row_id) AS bronze_row_id, encounter_id, patient_id, encounter_date, admission_date, discharge_date,
       encounter_type, department, primary_diagnosis, severity_level
FROM $audited_rows
WHERE valid
GROUP BY ALL
