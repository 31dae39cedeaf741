WITH waits AS (
    SELECT epoch_us(arrived_at) AS begins, epoch_us(coalesce(admitted_at, departed_at)) AS ends
    FROM $visit_flow_times
    WHERE begins < ends
), hours AS (
    SELECT day, epoch_us(day) + range * 3600000000 AS hour FROM $reporting_days, range(24)
), instants AS (
    SELECT instant, sum(arrivals) AS arrivals
    FROM (SELECT begins AS instant, 1 AS arrivals FROM waits UNION ALL SELECT hour, 0 FROM hours)
    GROUP BY instant
), queues AS (
    SELECT instant, arrivals, count(begins) AS waiting
    FROM instants LEFT JOIN waits ON begins <= instant AND instant < ends
    GROUP BY instant, arrivals
), beds AS (
    SELECT census_date AS day, sum(occupied_beds) AS beds FROM $daily_bed_census GROUP BY census_date
)
SELECT to_timestamp(hour // 1000000) AS hour_start, sum(arrivals)::BIGINT AS arrivals,
       arg_min(waiting, instant) AS waiting_at_start, max(waiting) AS peak_waiting,
       coalesce(beds, 0)::BIGINT AS occupied_beds
FROM hours JOIN queues ON instant - instant % 3600000000 = hour LEFT JOIN beds USING (day)
GROUP BY hour, beds
