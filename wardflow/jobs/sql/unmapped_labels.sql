WITH unlisted AS (
    SELECT column_name AS label_field, $standardized(value) AS spelling, count(*) AS row_count
    FROM $raw_values
    WHERE column_name IN ('encounter_type', 'department', 'primary_diagnosis', 'severity_level')
      AND spelling IS NOT NULL
    GROUP BY ALL
), distances AS (
    -- DuckDB counts edits in bytes. Against ASCII entries, any one byte can stand for a wider character.
    SELECT label_field, spelling, raw_value, canonical_value,
           levenshtein(regexp_replace(spelling, '[^[:ascii:]]', '~', 'g'), raw_value)::INT AS edits
    FROM unlisted JOIN label_mappings USING (label_field)
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY label_field, spelling ORDER BY edits, raw_value) = 1
)
SELECT label_field, spelling, row_count, raw_value AS nearest_spelling, edits, canonical_value AS suggested_label
FROM unlisted LEFT JOIN distances USING (label_field, spelling)
WHERE edits IS DISTINCT FROM 0
