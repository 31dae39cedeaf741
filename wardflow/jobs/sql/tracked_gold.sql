-- Gold with the tracked times of each encounter.
SELECT gold.*, visits.* EXCLUDE (encounter_id), visits.encounter_id IS NOT NULL AS is_tracked,
       timezone('UTC', arrived_at) AS arrived_utc
FROM $gold_build AS gold LEFT JOIN $visit_flow_times AS visits ON gold.encounter_id = visits.encounter_id
