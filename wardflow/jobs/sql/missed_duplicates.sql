WITH silver AS (
    SELECT *, [patient_id, encounter_date::VARCHAR, admission_date::VARCHAR, discharge_date::VARCHAR,
               encounter_type, department, primary_diagnosis, severity_level] AS details
    FROM $kept_rows
)
SELECT lost.encounter_id, lost.patient_id, lost.encounter_date, count(*) AS twins,
       min(twin.encounter_id) AS twin_encounter_id
FROM silver AS lost JOIN silver AS twin ON lost.details IS NOT DISTINCT FROM twin.details
WHERE lost.made_up AND NOT twin.made_up AND lost.patient_id IS NOT NULL
GROUP BY lost.bronze_row_id, lost.encounter_id, lost.patient_id, lost.encounter_date
