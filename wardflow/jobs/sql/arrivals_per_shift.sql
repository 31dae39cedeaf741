SELECT department,
       CASE WHEN isodow(arrived_utc) <= 5 THEN 'weekday' WHEN isodow(arrived_utc) > 5 THEN 'weekend'
            ELSE 'untracked' END AS day_type,
       coalesce(['night', 'day', 'evening'][hour(arrived_utc) // 8 + 1], 'untracked') AS shift,
       count(*) AS arrivals, sum(is_high_acuity)::BIGINT AS high_acuity_arrivals,
       coalesce(sum(readmission_eligible_flag * length_of_stay_days), 0)::BIGINT AS bed_days,
       coalesce(sum(readmission_eligible_flag * length_of_stay_days * is_high_acuity), 0)::BIGINT AS high_acuity_bed_days
FROM $tracked_gold
GROUP BY ALL
