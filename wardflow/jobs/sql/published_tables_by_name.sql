WITH delivered AS (
    SELECT COLUMNS(*)::VARCHAR FROM raw_encounters
    UNION ALL BY NAME
    SELECT * FROM encounter_feed WHERE change_kind = 'add'
)
SELECT 1 AS run_no, * FROM $published_figures
UNION ALL
SELECT 2, * FROM (WITH raw_encounters AS (FROM delivered) SELECT * FROM $published_figures)
