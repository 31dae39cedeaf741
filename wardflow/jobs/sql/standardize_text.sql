SELECT $standardized(raw.encounter_id) AS encounter_id,
       $standardized(raw.patient_id) AS patient_id,
       $trimmed(raw.encounter_date) AS encounter_date,
       $trimmed(raw.admission_date) AS admission_date,
       $trimmed(raw.discharge_date) AS discharge_date,
       $standardized(raw.encounter_type) AS encounter_type,
       $standardized(raw.department) AS department,
       $standardized(raw.primary_diagnosis) AS primary_diagnosis,
       $standardized(raw.severity_level) AS severity_level,
       $standardized(raw.is_admitted) AS is_admitted,
       $trimmed(raw.length_of_stay_days) AS length_of_stay_days
FROM raw_encounters AS raw
