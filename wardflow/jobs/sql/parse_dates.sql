SELECT * REPLACE ($parsed_date(encounter_date) AS encounter_date,
                  $parsed_date(admission_date) AS admission_date,
                  $parsed_date(discharge_date) AS discharge_date)
FROM $standardize_text
