WITH cleaned AS (
    SELECT 'silver' AS layer, encounter_date, length_of_stay_days FROM $silver_build
    UNION ALL
    SELECT 'gold', encounter_date, length_of_stay_days FROM $gold_build
)
SELECT layer, year(encounter_date)::INT AS encounter_year, count(*) AS row_count,
       coalesce(sum(length_of_stay_days), 0)::BIGINT AS bed_days
FROM cleaned GROUP BY ALL
UNION ALL SELECT 'bronze', NULL, count(*), NULL FROM raw_encounters
UNION ALL SELECT 'kpi_results', NULL, count(*), NULL FROM $kpi_results
