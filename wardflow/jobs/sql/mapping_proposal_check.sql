WITH proposals AS (
    SELECT proposal_id, label_field, $standardized(raw_value) AS spelling, $trimmed(canonical_value) AS label
    FROM mapping_proposals
)
SELECT p.*,
       CASE WHEN spelling IS NULL OR label IS NULL OR coalesce(p.label_field, '') NOT IN
                 ('encounter_type', 'department', 'primary_diagnosis', 'severity_level', 'is_admitted') THEN 'invalid'
            WHEN count(DISTINCT label) OVER (PARTITION BY p.label_field, spelling) > 1 THEN 'conflict'
            WHEN proposal_id > min(proposal_id) OVER (PARTITION BY p.label_field, spelling, label) THEN 'repeat'
            WHEN canonical_value = label THEN 'unchanged'
            WHEN canonical_value <> label THEN 'replaces'
            ELSE 'new' END AS status
FROM proposals AS p LEFT JOIN label_mappings AS m ON p.label_field = m.label_field AND spelling = raw_value
