SELECT date_trunc('month', encounter_date)::DATE AS month_start,
       count(*) AS raw_rows,
       count(*) FILTER (NOT valid) AS rejected,
       count(*) FILTER (duplicate_row_flag = 1) AS duplicates,
       count(*) FILTER (valid AND encounter_id IS NULL) AS missing_ids,
       count(*) FILTER (valid AND listed_type || listed_department || listed_diagnosis || listed_severity IS NULL)
           AS unknown_labels,
       count(*) FILTER (valid AND flag_los_mismatch = 1) AS los_mismatches,
       count(*) FILTER (valid AND is_admitted_inconsistent_flag = 1) AS admission_conflicts
FROM $audited_rows LEFT JOIN $duplicate_row_flags USING (bronze_row_id)
GROUP BY ALL
