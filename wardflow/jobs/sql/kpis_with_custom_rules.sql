WITH scopes AS (SELECT 1 AS scope, 1 AS min_gap, 28 AS max_gap, 5 AS listed),
     scoped_gold AS (
         SELECT 1 AS scope,
                * REPLACE ((encounter_type = 'Inpatient')::INT AS is_admitted,
                           (encounter_type = 'Inpatient')::INT * los_eligible_flag AS readmission_eligible_flag,
                           (severity_level = 'Critical')::INT AS is_high_acuity)
         FROM $flagged_silver
         WHERE encounter_date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31')
SELECT kpi_name, kpi_value, kpi_key FROM $kpis_per_scope
