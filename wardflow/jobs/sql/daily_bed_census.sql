SELECT department, day AS census_date,
       count(*) FILTER (admission_date = day) AS admissions,
       count(*) FILTER (discharge_date = day) AS discharges,
       count(*) FILTER (admission_date <= day AND day < discharge_date) AS occupied_beds
FROM $silver_stays, $reporting_days
GROUP BY department, day
