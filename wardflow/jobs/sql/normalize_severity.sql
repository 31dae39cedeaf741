SELECT $standardized(stored.severity_level) AS spelling, listed_severity AS severity_level, count(*) AS row_count
FROM $audited_rows
WHERE valid
GROUP BY ALL
