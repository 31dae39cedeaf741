WITH counted AS (
    SELECT encounter_id,
           $trimmed(raw.encounter_date) AS encounter_date,
           $trimmed(raw.admission_date) AS admission_date,
           $trimmed(raw.discharge_date) AS discharge_date,
           $trimmed(raw.department) AS department,
           $trimmed(raw.severity_level) AS severity_level,
           $trimmed(raw.primary_diagnosis) AS primary_diagnosis,
           length_of_stay_days,
           is_admitted
    FROM raw_encounters AS raw
)
SELECT sum((COLUMNS('(.*)') IS NULL)::INT)::BIGINT AS 'null_\1' FROM counted
