WITH stays AS (
    SELECT *, avg(length_of_stay_days) OVER (PARTITION BY primary_diagnosis, severity_level) AS expected
    FROM $gold_stays
)
SELECT department, primary_diagnosis, count(*) AS stays, sum(length_of_stay_days)::BIGINT AS observed_bed_days,
       sum(expected) AS expected_bed_days, observed_bed_days / nullif(expected_bed_days, 0) AS los_index
FROM stays
GROUP BY department, primary_diagnosis
