WITH activity AS (
    SELECT department, date_trunc('month', encounter_date)::DATE AS month_start, count(*) AS encounters,
           avg(is_admitted) AS admission_rate, avg(is_high_acuity) AS high_acuity_share
    FROM $gold_build GROUP BY ALL
), stays AS (
    SELECT department, date_trunc('month', encounter_date)::DATE AS month_start, avg(length_of_stay_days) AS mean_los,
           median(length_of_stay_days) AS median_los, avg(is_30d_readmission) AS readmission_rate
    FROM $stay_histories GROUP BY ALL
)
SELECT this.*, mean_los, median_los, readmission_rate,
       if(month(this.month_start) > 1, this.encounters - coalesce(earlier.encounters, 0), NULL) AS encounters_change
FROM activity AS this
LEFT JOIN stays USING (department, month_start)
LEFT JOIN activity AS earlier
       ON earlier.department = this.department AND month(earlier.month_start) = month(this.month_start) - 1
