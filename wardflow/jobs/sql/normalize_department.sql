SELECT $standardized(stored.department) AS spelling, listed_department AS department, count(*) AS row_count
FROM $audited_rows
WHERE valid
GROUP BY ALL
