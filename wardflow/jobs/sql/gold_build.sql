SELECT * FROM $flagged_silver WHERE year(encounter_date) = 2025
