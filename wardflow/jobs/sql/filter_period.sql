SELECT * FROM $silver_build WHERE year(encounter_date) = 2025
