WITH silver AS (SELECT *, is_admitted = 1 AND admission_date IS NOT NULL AS is_stay FROM $kept_rows),
     stays AS (SELECT * FROM silver WHERE is_stay AND patient_id IS NOT NULL AND year(encounter_date) = 2025),
     pairs AS (
         SELECT this.bronze_row_id, other.encounter_type, other.length_of_stay_days,
                this.admission_date - other.encounter_date AS seen_ago,
                if(other.is_stay, this.admission_date - other.discharge_date, NULL) AS discharged_ago,
                if(other.is_stay, other.admission_date - this.discharge_date, NULL) AS back_after
         FROM stays AS this
         LEFT JOIN silver AS other ON this.patient_id = other.patient_id AND this.bronze_row_id <> other.bronze_row_id),
     history AS (
         SELECT bronze_row_id,
                count(*) FILTER (seen_ago BETWEEN 1 AND 365) AS prior_encounters,
                count(*) FILTER (seen_ago BETWEEN 1 AND 365 AND encounter_type = 'Emergency') AS prior_emergencies,
                count(*) FILTER (discharged_ago BETWEEN 1 AND 365) AS prior_stays,
                coalesce(sum(length_of_stay_days) FILTER (discharged_ago BETWEEN 1
                  AND 365), 0)::BIGINT AS prior_bed_days,
                min(discharged_ago) FILTER (discharged_ago > 0)::INT AS days_since_discharge,
                (count(*) FILTER (back_after BETWEEN 1 AND 30) > 0)::INT AS returned_30d
         FROM pairs
         GROUP BY bronze_row_id)
SELECT encounter_id, patient_id, admission_date, discharge_date, encounter_type, department, primary_diagnosis,
       severity_level, length_of_stay_days, $age_on(admission_date) AS age_years, history.* EXCLUDE (bronze_row_id)
FROM stays JOIN history USING (bronze_row_id) LEFT JOIN $patient_register_current USING (patient_id)
