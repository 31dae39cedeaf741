-- The stays of all years, numbered along each patient's history.
SELECT *,
       row_number() OVER (
           PARTITION BY patient_id
           ORDER BY admission_date, discharge_date, encounter_id, encounter_date, encounter_type,
                    department, primary_diagnosis, severity_level
       ) AS stay_no
FROM $flagged_silver
WHERE readmission_eligible_flag = 1
