SELECT encounter_id, encounter_type, department, primary_diagnosis, severity_level,
       (listed_type IS NULL)::INT AS flag_missing_encounter_type,
       (listed_department IS NULL)::INT AS flag_missing_department,
       (listed_diagnosis IS NULL)::INT AS flag_missing_diagnosis,
       (listed_severity IS NULL)::INT AS flag_missing_severity
FROM $audited_rows
WHERE valid
