-- The silver rows with their tracer number and the origin of their identifier.
WITH numbered AS (
    SELECT *,
           encounter_id IS NULL AS made_up,
           if(encounter_id IS NULL, row_number() OVER (patient_day ORDER BY bronze_row_id), NULL) AS seq,
           if(encounter_id IS NULL, count(*) OVER patient_day, NULL) AS cnt
    FROM $ranked_copies
    WHERE duplicate_rank = 1
    WINDOW patient_day AS (PARTITION BY patient_id, encounter_date, encounter_id IS NULL)
)
SELECT * REPLACE (
    coalesce(encounter_id,
             patient_id || replace(encounter_date::VARCHAR, '-', '') || if(cnt > 1, printf('%02d', seq)[:2], '')
    ) AS encounter_id)
FROM numbered
