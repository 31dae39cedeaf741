WITH usable AS MATERIALIZED (
    SELECT entry_id, bay_id, open_beds AS beds, $department_of(entry.department) AS department,
           $parsed_date(entry.effective_date) AS since, $standardized(entry.care_level) AS care
    FROM bed_stock AS entry
    WHERE since IS NOT NULL AND open_beds >= 0
), figures AS (
    SELECT department, day AS census_date, beds, care
    FROM usable JOIN $reporting_days ON since <= day
    QUALIFY row_number() OVER (PARTITION BY bay_id, day ORDER BY since DESC, entry_id DESC) = 1
    UNION ALL BY NAME
    SELECT DISTINCT department, day AS census_date FROM usable, $reporting_days
    UNION ALL BY NAME
    SELECT department, census_date, occupied_beds AS taken FROM $daily_bed_census
)
SELECT department, census_date,
       coalesce(sum(beds), 0)::BIGINT AS open_beds,
       coalesce(sum(beds) FILTER (care IN ('high_dependency', 'intensive')), 0)::BIGINT AS high_care_beds,
       coalesce(sum(taken), 0)::BIGINT AS occupied_beds,
       open_beds - occupied_beds AS free_beds,
       occupied_beds / nullif(open_beds, 0) AS occupancy_rate
FROM figures
GROUP BY department, census_date
