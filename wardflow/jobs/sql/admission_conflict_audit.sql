SELECT encounter_id, encounter_type, source_is_admitted, is_admitted, is_admitted_inconsistent_flag
FROM $audited_rows
WHERE valid
