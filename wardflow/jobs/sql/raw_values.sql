-- One row per cell of the extract, as text.
SELECT column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_encounters) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
