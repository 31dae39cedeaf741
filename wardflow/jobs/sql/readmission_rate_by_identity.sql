WITH stays AS (SELECT * FROM $gold_stays LEFT JOIN $patient_merge_groups USING (patient_id)),
     people AS (
         SELECT 'as_recorded' AS basis, patient_id AS person, * FROM stays
         UNION ALL SELECT 'registered', patient_id, * FROM stays WHERE master_patient_id IS NOT NULL
         UNION ALL SELECT 'merged', master_patient_id, * FROM stays WHERE master_patient_id IS NOT NULL),
     gaps AS (
         SELECT basis, admission_date - lag(discharge_date) OVER history AS gap
         FROM people
         WINDOW history AS (PARTITION BY basis, person ORDER BY admission_date, discharge_date))
SELECT basis, count(*) AS stays, count(*) FILTER (gap BETWEEN 0 AND 30) AS readmissions,
       readmissions / count(*) AS readmission_rate
FROM gaps
GROUP BY basis
