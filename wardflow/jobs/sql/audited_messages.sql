-- Every distinct feed message, audited like a row of the extract.
WITH raw_encounters AS (SELECT DISTINCT * FROM encounter_feed)
SELECT stored.message_id, stored.received_at, stored.change_kind, * FROM $audited_rows
