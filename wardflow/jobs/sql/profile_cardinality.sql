SELECT count(*) AS total_rows, count(DISTINCT COLUMNS('^(encounter|patient)_id$')) AS 'distinct_\1_ids'
FROM raw_encounters
