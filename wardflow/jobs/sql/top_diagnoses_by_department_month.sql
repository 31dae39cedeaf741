WITH counts AS (
    SELECT department, date_trunc('month', encounter_date)::DATE AS month_start, primary_diagnosis,
           count(*) AS encounters
    FROM $gold_build GROUP BY ALL
)
SELECT department, month_start,
       row_number() OVER (department_month ORDER BY encounters DESC, primary_diagnosis)::INT AS diagnosis_rank,
       primary_diagnosis, encounters, encounters / sum(encounters) OVER department_month AS share
FROM counts
WINDOW department_month AS (PARTITION BY department, month_start)
QUALIFY diagnosis_rank <= 3
