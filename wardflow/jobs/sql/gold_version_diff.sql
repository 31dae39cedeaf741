WITH first_version AS (SELECT * FROM $silver_build WHERE year(encounter_date) = 2025),
     second_version AS (SELECT * FROM $silver_corrections_upsert WHERE year(encounter_date) = 2025)
SELECT 'removed' AS diff_kind, * FROM (FROM first_version EXCEPT ALL FROM second_version)
UNION ALL
SELECT 'added', * FROM (FROM second_version EXCEPT ALL FROM first_version)
