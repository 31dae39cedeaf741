WITH raw AS (SELECT * FROM $audited_rows WHERE year(encounter_date) = 2025),
     counted (basis, in_bed, days) AS (
         SELECT 'source', stored.is_admitted IS TRUE, stored.length_of_stay_days FROM raw
         UNION ALL SELECT 'validated', is_admitted = 1, length_of_stay_days FROM raw WHERE valid
         UNION ALL SELECT 'gold', is_admitted = 1, length_of_stay_days FROM $gold_build)
SELECT basis, count(in_bed) AS encounters, count(*) FILTER (in_bed) AS admitted,
       avg(in_bed::INT) AS admission_rate, avg(days) FILTER (in_bed) AS mean_los
FROM (VALUES ('source'), ('validated'), ('gold')) AS bases (basis) LEFT JOIN counted USING (basis)
GROUP BY basis
