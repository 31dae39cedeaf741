SELECT encounter_id, encounter_type, department, primary_diagnosis, severity_level FROM $normalize_labels
