SELECT range::INT AS max_days, count(stay_no) AS stays, count(*) FILTER (gap_days BETWEEN 0 AND range) AS readmissions,
       readmissions / nullif(stays, 0) AS readmission_rate
FROM range(91) LEFT JOIN $stay_histories ON true
GROUP BY range
