WITH corrected AS $corrected_extract
SELECT * FROM (WITH raw_encounters AS (FROM corrected) SELECT * FROM $silver_build)
