-- The gold stays, numbered along each patient's history and compared with the stay before.
SELECT *,
       row_number() OVER history AS stay_no,
       lag(discharge_date) OVER history AS prev_discharge_date,
       (admission_date - prev_discharge_date)::INT AS gap_days,
       coalesce(gap_days BETWEEN 0 AND 30, false)::INT AS is_30d_readmission
FROM $gold_stays
WINDOW history AS (
    PARTITION BY patient_id
    ORDER BY admission_date, discharge_date, encounter_id, encounter_date, encounter_type,
             department, primary_diagnosis, severity_level)
