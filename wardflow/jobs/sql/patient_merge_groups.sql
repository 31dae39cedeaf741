WITH RECURSIVE links AS (
    SELECT $standardized(patient_id) AS a, $standardized(merged_into) AS b FROM patient_records
), both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reach (patient_id, relative) AS (
    SELECT a, a FROM both_ways WHERE a IS NOT NULL
    UNION
    SELECT patient_id, b FROM reach JOIN both_ways ON relative = a WHERE b IS NOT NULL
), seen AS (
    SELECT patient_id AS relative, count(*) AS encounters FROM $silver_build GROUP BY ALL
)
SELECT patient_id, min(relative) AS master_patient_id, count(*) AS group_size,
       coalesce(sum(encounters), 0)::BIGINT AS group_encounters
FROM reach LEFT JOIN seen USING (relative)
GROUP BY patient_id
