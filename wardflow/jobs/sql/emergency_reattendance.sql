WITH attendances AS (SELECT * FROM $silver_build WHERE encounter_type = 'Emergency' AND patient_id IS NOT NULL)
SELECT this.encounter_id, this.patient_id, this.encounter_date, later.encounter_date AS next_emergency_date,
       (later.encounter_date - this.encounter_date)::INT AS days_to_next,
       coalesce(days_to_next <= 7, false)::INT AS reattended_7d
FROM attendances AS this
ASOF LEFT JOIN attendances AS later ON this.patient_id = later.patient_id AND this.encounter_date < later.encounter_date
WHERE year(this.encounter_date) = 2025
