SELECT department, primary_diagnosis, discharge_destination, count(*) AS stays,
       sum(length_of_stay_days)::BIGINT AS bed_days, avg(length_of_stay_days) AS mean_los,
       median(length_of_stay_days) AS median_los, quantile_cont(length_of_stay_days, 0.9) AS p90_los,
       quantile_cont(length_of_stay_days, 0.99) AS p99_los, max(length_of_stay_days) AS max_los
FROM $tracked_gold
WHERE readmission_eligible_flag = 1
GROUP BY ALL
