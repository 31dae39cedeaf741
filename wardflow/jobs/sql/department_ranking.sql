WITH departments AS (
    SELECT department, count(*) AS encounters, count(*) FILTER (readmission_eligible_flag = 1) AS stays,
           avg(length_of_stay_days) FILTER (readmission_eligible_flag = 1) AS mean_los
    FROM $gold_build GROUP BY department
)
SELECT department, encounters, encounters / sum(encounters) OVER () AS volume_share,
       row_number() OVER (ORDER BY encounters DESC, department)::INT AS volume_rank, stays, mean_los,
       if(stays > 0, row_number() OVER (ORDER BY mean_los DESC NULLS LAST, department), NULL)::INT AS los_rank
FROM departments
