SELECT row_number() OVER (
           ORDER BY patient_id, encounter_date, admission_date, discharge_date, encounter_id, encounter_type,
                    department, primary_diagnosis, severity_level, is_admitted, length_of_stay_days
       ) AS bronze_row_id, *
FROM raw_encounters
