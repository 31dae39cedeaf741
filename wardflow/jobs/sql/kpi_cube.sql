SELECT quarter(encounter_date)::INT AS encounter_quarter, department, encounter_type, severity_level,
       count(*) AS encounters, count(DISTINCT patient_id) AS patients, avg(is_admitted) AS admission_rate,
       avg(length_of_stay_days) FILTER (readmission_eligible_flag = 1) AS mean_los,
       median(length_of_stay_days) FILTER (readmission_eligible_flag = 1) AS median_los
FROM $gold_build
GROUP BY CUBE (encounter_quarter, department, encounter_type, severity_level)
HAVING count(*) > 0
