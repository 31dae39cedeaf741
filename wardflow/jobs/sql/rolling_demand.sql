WITH silver AS $silver_build
SELECT departments.department, day AS report_date,
       count(*) FILTER (encounter_date = day) AS encounters,
       count(*) FILTER (encounter_date >= day - 6) AS encounters_7d,
       count(DISTINCT patient_id) AS patients_28d
FROM (SELECT DISTINCT department, day FROM (SELECT DISTINCT department FROM silver), $reporting_days) AS departments
LEFT JOIN silver ON silver.department = departments.department AND encounter_date BETWEEN day - 27 AND day
GROUP BY departments.department, day
