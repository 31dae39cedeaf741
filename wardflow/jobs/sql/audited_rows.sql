-- Every raw row with its tracer number, its stored values, its cleaned values and its defects.
WITH entries AS (
    SELECT label_field || '/' || raw_value AS entry, canonical_value FROM label_mappings
), typed AS MATERIALIZED (
    SELECT bronze_row_id,
           raw AS stored,
           $standardized(raw.encounter_id) AS encounter_id,
           $standardized(raw.patient_id) AS patient_id,
           $parsed_date(raw.encounter_date) AS encounter_date,
           $parsed_date(raw.admission_date) AS admission_date,
           $parsed_date(raw.discharge_date) AS discharge_date,
           types.canonical_value AS listed_type,
           departments.canonical_value AS listed_department,
           diagnoses.canonical_value AS listed_diagnosis,
           severities.canonical_value AS listed_severity,
           flags.canonical_value AS listed_flag,
           regexp_extract($trimmed(raw.length_of_stay_days),
                          '^[[:space:]]*([+-]?(\d*\.\d|\d+\.?))\d*[[:space:]]*$', 1) AS stay_number
    FROM $bronze_row_ids AS raw
    LEFT JOIN entries AS types ON types.entry = 'encounter_type/' || $standardized(raw.encounter_type)
    LEFT JOIN entries AS departments ON departments.entry = 'department/' || $standardized(raw.department)
    LEFT JOIN entries AS diagnoses ON diagnoses.entry = 'primary_diagnosis/' || $standardized(raw.primary_diagnosis)
    LEFT JOIN entries AS severities ON severities.entry = 'severity_level/' || $standardized(raw.severity_level)
    LEFT JOIN entries AS flags ON flags.entry = 'is_admitted/' || $standardized(raw.is_admitted)
)
SELECT *,
       discharge_date IS NOT NULL AND (discharge_date < admission_date) IS NOT TRUE AS valid,
       coalesce(listed_type, 'Unknown_Encounter') AS encounter_type,
       coalesce(listed_department, 'Unknown_Department') AS department,
       coalesce(listed_diagnosis, 'Unknown_Diagnosis') AS primary_diagnosis,
       coalesce(listed_severity, 'Unknown_Severity') AS severity_level,
       (encounter_type IN ('Inpatient', 'Observation'))::INT AS is_admitted,
       (discharge_date - admission_date)::INT AS length_of_stay_days,
       try_cast(try_cast(stay_number AS DECIMAL(38, 1)) AS INT) AS source_los,
       coalesce(source_los IS NULL OR source_los <> length_of_stay_days, false)::INT AS flag_los_mismatch,
       CASE listed_flag WHEN '1' THEN 1 WHEN '0' THEN 0 END AS source_is_admitted,
       coalesce(source_is_admitted <> is_admitted
                AND encounter_type IN ('Inpatient', 'Observation', 'Emergency', 'Outpatient'),
                false)::INT AS is_admitted_inconsistent_flag
FROM typed
