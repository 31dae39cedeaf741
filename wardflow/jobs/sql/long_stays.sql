WITH stays AS (
    SELECT *,
           100 * count(*) OVER (PARTITION BY department ORDER BY length_of_stay_days)
               >= 95 * count(*) OVER (PARTITION BY department) AS covers
    FROM $gold_stays
)
SELECT encounter_id, patient_id, admission_date, discharge_date, department, length_of_stay_days,
       min(length_of_stay_days) FILTER (covers) OVER (PARTITION BY department) AS threshold_days,
       length_of_stay_days - threshold_days AS excess_days,
       length_of_stay_days / sum(length_of_stay_days) OVER (PARTITION BY department) AS bed_day_share
FROM stays
QUALIFY excess_days > 0
