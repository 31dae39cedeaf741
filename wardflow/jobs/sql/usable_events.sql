WITH events AS (
    SELECT DISTINCT event_id, event_at,
           $standardized(sent.encounter_id) AS encounter_id,
           $standardized(sent.event_kind) AS event_kind,
           $standardized(sent.discharge_destination) AS discharge_destination
    FROM flow_events AS sent
)
SELECT * FROM events
WHERE encounter_id IS NOT NULL AND event_at IS NOT NULL AND event_kind IN ('arrival', 'admission', 'departure')
