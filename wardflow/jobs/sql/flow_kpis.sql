SELECT department, encounter_type, count(*) AS encounters, count(*) FILTER (is_tracked) AS tracked,
       median(seconds_to_admission) AS median_seconds_to_admission,
       quantile_cont(seconds_to_admission, 0.9) AS p90_seconds_to_admission,
       median(seconds_to_departure) AS median_seconds_to_departure,
       quantile_cont(seconds_to_departure, 0.9) AS p90_seconds_to_departure
FROM $tracked_gold
GROUP BY ALL
