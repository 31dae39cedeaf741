SELECT * REPLACE (if(flag_missing_encounter_type = 0, encounter_type, NULL) AS encounter_type,
                  if(flag_missing_department = 0, department, NULL) AS department,
                  if(flag_missing_diagnosis = 0, primary_diagnosis, NULL) AS primary_diagnosis,
                  if(flag_missing_severity = 0, severity_level, NULL) AS severity_level)
FROM $normalize_labels
