SELECT patient_id, count(*) AS encounters, sum(is_emergency)::BIGINT AS emergencies,
       sum(readmission_eligible_flag)::BIGINT AS stays,
       coalesce(sum(readmission_eligible_flag * length_of_stay_days), 0)::BIGINT AS bed_days,
       min(encounter_date) AS first_encounter, max(encounter_date) AS last_encounter,
       rank() OVER (ORDER BY count(*) DESC) AS attendance_rank
FROM $gold_build
WHERE patient_id IS NOT NULL
GROUP BY patient_id
