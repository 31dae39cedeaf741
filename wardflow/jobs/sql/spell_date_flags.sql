SELECT $trimmed(stored.encounter_date) AS encounter_date_txt,
       $trimmed(stored.admission_date) AS admission_date_txt,
       $trimmed(stored.discharge_date) AS discharge_date_txt,
       encounter_date, admission_date, discharge_date,
       (discharge_date IS NOT NULL)::INT AS has_discharge_date,
       (valid OR admission_date IS NULL)::INT AS is_discharge_on_or_after_admission
FROM $audited_rows
