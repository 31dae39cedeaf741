SELECT department, hour(arrived_utc)::INT AS arrival_hour, count(*) AS encounters,
       sum(is_high_acuity)::BIGINT AS high_acuity, avg(is_high_acuity) AS high_acuity_share,
       avg(length_of_stay_days) FILTER (is_high_acuity = 1 AND readmission_eligible_flag = 1) AS high_acuity_mean_los
FROM $tracked_gold
GROUP BY ALL
