SELECT $standardized(stored.primary_diagnosis) AS spelling, listed_diagnosis AS primary_diagnosis, count(*) AS row_count
FROM $audited_rows
WHERE valid
GROUP BY ALL
