WITH visits AS (
    SELECT encounter_id,
           min(event_at) FILTER (event_kind = 'arrival') AS arrived_at,
           min(event_at) FILTER (event_kind = 'admission') AS admitted_at,
           max(event_at) FILTER (event_kind = 'departure') AS departed_at,
           last(discharge_destination ORDER BY event_at, event_id) FILTER (event_kind = 'departure')
               AS discharge_destination
    FROM $usable_events
    GROUP BY encounter_id
)
SELECT *,
       if(admitted_at >= arrived_at, (epoch_us(admitted_at) - epoch_us(arrived_at)) // 1000000, NULL)
           AS seconds_to_admission,
       if(departed_at >= arrived_at, (epoch_us(departed_at) - epoch_us(arrived_at)) // 1000000, NULL)
           AS seconds_to_departure
FROM visits
