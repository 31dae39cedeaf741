-- The KPIs after the messages that were received before the date in "snapshot".
WITH known AS (SELECT feed.* FROM encounter_feed AS feed, snapshot WHERE timezone('UTC', received_at) < as_of),
     corrected AS (WITH encounter_feed AS (FROM known) SELECT * FROM $corrected_extract)
SELECT * FROM snapshot, (WITH raw_encounters AS (FROM corrected) SELECT * FROM $kpi_results)
