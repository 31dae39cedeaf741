SELECT encounter_id, count(*) AS row_count, count(*) FILTER (made_up) AS synthetic_rows,
       count(DISTINCT patient_id) AS patients,
       concat_ws(',',
           if(count(DISTINCT [patient_id]) > 1, 'patient_id', NULL),
           if(count(DISTINCT [encounter_date]) > 1, 'encounter_date', NULL),
           if(count(DISTINCT [encounter_type]) > 1, 'encounter_type', NULL),
           if(count(DISTINCT [admission_date]) > 1, 'admission_date', NULL),
           if(count(DISTINCT [discharge_date]) > 1, 'discharge_date', NULL),
           if(count(DISTINCT [department]) > 1, 'department', NULL),
           if(count(DISTINCT [primary_diagnosis]) > 1, 'primary_diagnosis', NULL),
           if(count(DISTINCT [severity_level]) > 1, 'severity_level', NULL),
           if(count(DISTINCT [is_admitted]) > 1, 'is_admitted', NULL),
           if(count(DISTINCT [length_of_stay_days]) > 1, 'length_of_stay_days', NULL)
       ) AS differing_columns
FROM $kept_rows
WHERE encounter_id IS NOT NULL
GROUP BY encounter_id
HAVING count(*) > 1
