WITH scoped_gold AS (SELECT year(encounter_date)::INT AS scope, *
FROM $flagged_silver WHERE encounter_date IS NOT NULL),
     scopes AS (SELECT DISTINCT scope, 0 AS min_gap, 30 AS max_gap, 3 AS listed FROM scoped_gold)
SELECT scope AS encounter_year, kpi_name, kpi_value, kpi_key FROM $kpis_per_scope
