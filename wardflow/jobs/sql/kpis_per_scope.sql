-- The KPI rows for each of "scopes" (scope, min_gap, max_gap, listed) over its rows in "scoped_gold".
WITH encounters AS (
    SELECT *,
           if(readmission_eligible_flag = 1, length_of_stay_days, NULL) AS days,
           admission_date - lag(discharge_date) OVER (
               PARTITION BY scope, patient_id, readmission_eligible_flag ORDER BY admission_date, discharge_date
           ) AS gap
    FROM scoped_gold
), figures AS (
    SELECT scope,
           unnest([1, 2, 3, 4, 5, 6, 10]) AS kpi,
           unnest([count(is_admitted), avg(is_admitted), avg(days), median(days), avg(is_high_acuity),
                   avg(is_emergency),
                   count(days) FILTER (gap BETWEEN min_gap AND max_gap) / nullif(count(days), 0)]) AS figure,
           NULL AS kpi_key
    FROM scopes LEFT JOIN encounters USING (scope)
    GROUP BY scope
    UNION ALL
    SELECT scope, 7, avg(days), department FROM encounters WHERE days IS NOT NULL GROUP BY scope, department
    UNION ALL
    SELECT scope, 8, count(*) / sum(count(*)) OVER (PARTITION BY scope), department
    FROM encounters GROUP BY scope, department
    UNION ALL
    SELECT scope, 9, count(*), primary_diagnosis FROM encounters GROUP BY scope, primary_diagnosis
), leaders AS (
    SELECT *, if(kpi IN (3, 4, 7), round(figure * 1e3) / 1e3, round(figure * 1e6) / 1e6) AS rounded
    FROM figures JOIN scopes USING (scope)
    QUALIFY row_number() OVER (PARTITION BY scope, kpi ORDER BY figure DESC, kpi_key) <= if(kpi = 9, listed, 1)
)
SELECT scope, 'kpi_' || kpi AS kpi_name, if(kpi IN (1, 9), figure::BIGINT::VARCHAR, $kpi_text(rounded)) AS kpi_value,
       kpi_key
FROM leaders
