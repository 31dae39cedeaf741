WITH due AS (
    SELECT report_id, kpi_name, kpi_key, kpi_value AS computed, true AS is_computed
    FROM $kpi_results, (SELECT DISTINCT report_id FROM reported_kpis)
), paired AS (
    SELECT coalesce(e.report_id, d.report_id) AS report_id, entry_id,
           coalesce(e.kpi_name, d.kpi_name) AS kpi_name, coalesce(e.kpi_key, d.kpi_key) AS kpi_key,
           nullif(regexp_extract(kpi_value, '^ *([+-]?\d+(\.\d+)?) *$', 1), '') AS reported, computed, is_computed
    FROM reported_kpis AS e
    FULL JOIN due AS d ON e.report_id = d.report_id AND e.kpi_name = d.kpi_name AND e.kpi_key IS NOT DISTINCT
    FROM d.kpi_key
)
SELECT report_id, entry_id, kpi_name, kpi_key, reported::DOUBLE AS reported_value, computed::DOUBLE AS computed_value,
       reported_value - computed_value AS difference,
       CASE WHEN entry_id IS NULL THEN 'missing'
            WHEN is_computed IS NULL THEN 'unexpected'
            WHEN difference IS NULL THEN 'not_comparable'
            WHEN abs(try_cast(reported AS DECIMAL(33, 15)) - computed::DECIMAL(33, 15)) * 100
                 <= computed::DECIMAL(33, 15) THEN 'match'
            ELSE 'off' END AS status
FROM paired
