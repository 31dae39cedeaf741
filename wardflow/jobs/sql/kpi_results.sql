WITH scopes AS (SELECT 1 AS scope, 0 AS min_gap, 30 AS max_gap, 3 AS listed),
     scoped_gold AS (SELECT 1 AS scope, * FROM $gold_build)
SELECT kpi_name, kpi_value, kpi_key FROM $kpis_per_scope
