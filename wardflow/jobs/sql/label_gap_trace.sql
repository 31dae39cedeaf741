SELECT bronze_row_id,
       $standardized(stored.encounter_type) AS encounter_type_txt,
       listed_type AS encounter_type_clean, encounter_type AS encounter_type_final,
       $standardized(stored.department) AS department_txt,
       listed_department AS department_clean, department AS department_final,
       $standardized(stored.primary_diagnosis) AS primary_diagnosis_txt,
       listed_diagnosis AS primary_diagnosis_clean, primary_diagnosis AS primary_diagnosis_final,
       $standardized(stored.severity_level) AS severity_level_txt,
       listed_severity AS severity_level_clean, severity_level AS severity_level_final,
       (listed_type IS NULL)::INT AS flag_missing_encounter_type,
       (listed_department IS NULL)::INT AS flag_missing_department,
       (listed_diagnosis IS NULL)::INT AS flag_missing_diagnosis,
       (listed_severity IS NULL)::INT AS flag_missing_severity
FROM $audited_rows
WHERE valid AND listed_type || listed_department || listed_diagnosis || listed_severity IS NULL
