WITH known AS (SELECT list(label_field || '/' || canonical_value) AS labels FROM label_mappings),
     gold AS (SELECT *, count(encounter_id) OVER (PARTITION BY encounter_id) AS id_rows FROM $gold_build, known),
     counted AS (
         SELECT count(*) AS rows_checked,
                count(*) FILTER (encounter_id IS NULL) AS null_id,
                count(*) FILTER (id_rows > 1) AS repeated_id,
                count(*) FILTER ('encounter_type/' || g.encounter_type NOT IN labels) AS encounter_type,
                count(*) FILTER ('department/' || g.department NOT IN labels
                                 AND g.department <> 'Unknown_Department') AS department,
                count(*) FILTER ('primary_diagnosis/' || g.primary_diagnosis NOT IN labels) AS primary_diagnosis,
                count(*) FILTER ('severity_level/' || g.severity_level NOT IN labels
                                 AND g.severity_level <> 'Unknown_Severity') AS severity_level,
                count(*) FILTER (discharge_date < admission_date) AS spell_order,
                count(*) FILTER (is_admitted = 1 AND discharge_date - admission_date IS NULL) AS admitted_dates,
                count(*) FILTER ((is_admitted = 1) <> (g.encounter_type IN ('Inpatient', 'Observation')))
                    AS admitted_rule,
                count(*) FILTER (g.encounter_type IN ('Emergency', 'Outpatient')
                                 AND (encounter_date = admission_date AND admission_date = discharge_date) IS NOT TRUE
                ) AS same_day
         FROM gold AS g)
SELECT rule_name, violations, rows_checked, violations = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE rows_checked) INTO NAME rule_name VALUE violations)
