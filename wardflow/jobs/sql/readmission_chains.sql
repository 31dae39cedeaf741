WITH stays AS (
    SELECT *, max(stay_no) FILTER (is_30d_readmission = 0) OVER (PARTITION BY patient_id ORDER BY stay_no) AS opened_by
    FROM $stay_histories
    WHERE patient_id IS NOT NULL
)
SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY opened_by)::INT AS chain_no,
       arg_min(admission_date, stay_no) AS first_admission, arg_max(discharge_date, stay_no) AS last_discharge,
       count(*) AS stays, sum(length_of_stay_days)::BIGINT AS bed_days
FROM stays
GROUP BY patient_id, opened_by
HAVING count(*) > 1
