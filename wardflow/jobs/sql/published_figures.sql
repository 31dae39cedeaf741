SELECT 'silver_encounters_final' AS table_name, 'encounters' AS figure_name, department AS figure_key,
       count(*)::VARCHAR AS figure_value
FROM $silver_build GROUP BY department
UNION ALL
SELECT 'gold_encounters_final', 'encounters', department, count(*)::VARCHAR FROM $gold_build GROUP BY department
UNION ALL
SELECT 'kpi_results', kpi_name, kpi_key, kpi_value FROM $kpi_results
