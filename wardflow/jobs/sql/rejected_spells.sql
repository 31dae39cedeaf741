SELECT stored.* EXCLUDE (bronze_row_id),
       CASE WHEN $trimmed(stored.discharge_date) IS NULL THEN 'missing_discharge'
            WHEN audited.discharge_date IS NULL THEN 'unreadable_discharge'
            ELSE 'discharge_before_admission' END AS reason
FROM $audited_rows AS audited
WHERE NOT valid
