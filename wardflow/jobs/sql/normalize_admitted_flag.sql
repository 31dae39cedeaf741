SELECT $standardized(stored.is_admitted) AS spelling, source_is_admitted, count(*) AS row_count
FROM $audited_rows
WHERE valid
GROUP BY ALL
