-- The valid rows, ranked within their set of duplicates.
SELECT *,
       row_number() OVER (copies ORDER BY bronze_row_id) AS duplicate_rank,
       count(*) OVER copies AS set_size,
       min(bronze_row_id) OVER copies AS kept_row_id
FROM $audited_rows
WHERE valid
WINDOW copies AS (
    PARTITION BY encounter_id, patient_id, encounter_date, admission_date, discharge_date,
                 encounter_type, department, primary_diagnosis, severity_level)
