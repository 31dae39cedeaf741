WITH stays AS (
    SELECT *, lead(is_30d_readmission, 1, 0) OVER (PARTITION BY patient_id ORDER BY stay_no) AS followed,
           $age_on(admission_date) AS age
    FROM $stay_histories
    LEFT JOIN $patient_register_current USING (patient_id)
    LEFT JOIN $visit_flow_times USING (encounter_id)
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 17 THEN '0-17' WHEN age <= 64 THEN '18-64'
            WHEN age <= 79 THEN '65-79' ELSE '80+' END AS age_band,
       primary_diagnosis, discharge_destination,
       count(*) AS stays, sum(followed)::BIGINT AS followed_stays, avg(followed) AS followed_rate
FROM stays
GROUP BY ALL
