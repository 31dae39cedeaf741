SELECT encounter_id, admission_date, discharge_date, is_admitted,
       (admission_date IS NOT NULL)::INT AS los_eligible_flag,
       los_eligible_flag * is_admitted AS readmission_eligible_flag
FROM $audited_rows
WHERE valid
