WITH steps (step_no, step_name, records) AS (
    SELECT 1, 'raw', count(*) FROM raw_encounters
    UNION ALL SELECT 2, 'valid_spells', count(*) FROM $audited_rows WHERE valid
    UNION ALL SELECT 3, 'deduplicated', count(*) FROM $silver_build
    UNION ALL SELECT 4, 'in_period', count(*) FROM $gold_build
)
SELECT *,
       records - lag(records) OVER (ORDER BY step_no) AS row_change,
       100 * (records - max(records) OVER ()) / nullif(max(records) OVER (), 0) AS pct_change_from_raw
FROM steps
