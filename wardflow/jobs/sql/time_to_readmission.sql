WITH stays AS $gold_stays,
     discharges AS (
         SELECT this.primary_diagnosis, DATE '2025-12-31' - this.discharge_date AS follow_up,
                later.admission_date - this.discharge_date AS back_after
         FROM stays AS this
         ASOF LEFT JOIN stays AS later
              ON this.patient_id = later.patient_id AND this.discharge_date < later.admission_date
         WHERE this.patient_id IS NOT NULL AND follow_up > 0),
     days AS (
         SELECT primary_diagnosis, range::INT AS day_no,
                count(*) FILTER (follow_up >= range AND (back_after < range) IS NOT TRUE) AS at_risk,
                count(*) FILTER (follow_up >= range AND back_after = range) AS returned
         FROM discharges, range(1, 91)
         GROUP BY primary_diagnosis, range)
SELECT *, product(if(at_risk > 0, 1 - returned / at_risk, 1)) OVER (PARTITION BY primary_diagnosis ORDER BY day_no)
              AS share_not_returned
FROM days
