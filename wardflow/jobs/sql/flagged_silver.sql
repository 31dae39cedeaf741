-- Silver of all years with the flags of gold.
SELECT *,
       (admission_date IS NOT NULL)::INT AS los_eligible_flag,
       los_eligible_flag * is_admitted AS readmission_eligible_flag,
       (severity_level IN ('High', 'Critical'))::INT AS is_high_acuity,
       (encounter_type = 'Emergency')::INT AS is_emergency
FROM $silver_build
