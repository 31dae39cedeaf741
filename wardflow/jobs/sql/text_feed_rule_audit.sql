SELECT message_id, source_los, length_of_stay_days AS computed_los, flag_los_mismatch,
       source_is_admitted, is_admitted_inconsistent_flag
FROM $audited_messages
WHERE valid AND change_kind <> 'void'
