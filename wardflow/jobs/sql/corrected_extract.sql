-- The extract after the last message about each encounter has replaced or removed its rows.
WITH deciding AS (
    SELECT *, $standardized(encounter_id) AS source_id
    FROM encounter_feed
    QUALIFY source_id IS NULL
         OR row_number() OVER (PARTITION BY source_id ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT COLUMNS(*)::VARCHAR FROM raw_encounters AS raw ANTI JOIN deciding ON $standardized(raw.encounter_id) = source_id
UNION ALL BY NAME
SELECT * EXCLUDE (source_id) FROM deciding WHERE change_kind <> 'void'
