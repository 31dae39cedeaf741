SELECT encounter_id, encounter_type, is_admitted FROM $audited_rows WHERE valid
