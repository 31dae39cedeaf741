WITH offered AS (
    SELECT label_field, raw_value, canonical_value, 0 AS priority FROM label_mappings
    UNION ALL
    SELECT label_field, spelling, label, 1 FROM $mapping_proposal_check WHERE status IN ('new', 'replaces')
), merged AS (
    SELECT label_field, raw_value, arg_max(canonical_value, priority) AS canonical_value FROM offered GROUP BY ALL
), both_silvers AS (
    SELECT false AS relabelled, * FROM $silver_build
    UNION ALL
    SELECT true, * FROM (WITH label_mappings AS (FROM merged) SELECT * FROM $silver_build)
)
SELECT label_field, label, count(*) FILTER (NOT relabelled) AS rows_before, count(*) FILTER (relabelled) AS rows_after
FROM both_silvers UNPIVOT (label FOR label_field IN (encounter_type, department, primary_diagnosis, severity_level))
GROUP BY label_field, label
