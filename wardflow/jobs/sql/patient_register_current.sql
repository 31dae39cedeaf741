WITH records AS (SELECT * REPLACE ($standardized(patient_id) AS patient_id) FROM patient_records)
SELECT patient_id, record_id, $parsed_date(records.birth_date) AS birth_date, $standardized(records.sex) AS sex,
       count(*) OVER (PARTITION BY patient_id) AS versions
FROM records
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
