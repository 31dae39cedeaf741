WITH attendances AS (
    SELECT *, EXISTS (
               FROM $silver_stays AS stay
               WHERE stay.patient_id = gold.patient_id AND stay.admission_date - gold.encounter_date IN (0, 1)
           ) AS admitted
    FROM $gold_build AS gold
    WHERE is_emergency = 1 AND patient_id IS NOT NULL
)
SELECT department, primary_diagnosis, count(*) AS attendances, count(*) FILTER (admitted) AS converted,
       avg(admitted::INT) AS conversion_rate
FROM attendances
GROUP BY ALL
