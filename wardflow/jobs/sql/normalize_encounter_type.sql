SELECT $standardized(stored.encounter_type) AS spelling, listed_type AS encounter_type, count(*) AS row_count
FROM $audited_rows
WHERE valid
GROUP BY ALL
