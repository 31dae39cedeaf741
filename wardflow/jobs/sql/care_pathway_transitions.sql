WITH steps AS (
    SELECT department AS from_department, lead(department) OVER path AS to_department,
           lead(encounter_date) OVER path - encounter_date AS gap
    FROM $gold_build
    WHERE patient_id IS NOT NULL
    WINDOW path AS (PARTITION BY patient_id ORDER BY encounter_date, encounter_id, department)
)
SELECT from_department, to_department, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_department) AS share, median(gap) AS median_gap_days
FROM steps
WHERE to_department IS NOT NULL
GROUP BY from_department, to_department
