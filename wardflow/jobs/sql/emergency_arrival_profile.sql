SELECT iso_weekday, arrival_hour, count(arrived_at) AS arrivals,
       count(arrived_at) / nullif(sum(count(arrived_at)) OVER (), 0) AS share,
       median(seconds_to_departure) AS median_seconds_to_departure
FROM (SELECT (range // 24 + 1)::INT AS iso_weekday, (range % 24)::INT AS arrival_hour FROM range(168))
LEFT JOIN $tracked_gold ON is_emergency = 1 AND isodow(arrived_utc) = iso_weekday AND hour(arrived_utc) = arrival_hour
GROUP BY iso_weekday, arrival_hour
