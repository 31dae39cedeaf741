SELECT unnest(CASE step_name
           WHEN 'raw' THEN ['encounters_bronze_rowid', 'encounters_silver_standard_txt',
                            'encounters_silver_parsed_dates_flagged']
           WHEN 'valid_spells' THEN ['encounters_silver_parsed_dates', 'encounters_silver_impute_categoricals',
                                     'encounters_silver_los', 'encounters_silver_is_admitted_clean',
                                     'encounters_silver_kpi_eligibility_flags', 'encounters_silver_dedup_flagged']
           WHEN 'deduplicated' THEN ['encounters_silver_dedup', 'encounters_silver_encounter_id_synth',
                                     'silver_encounters_final']
           ELSE ['gold_encounters_final']
       END) AS view_name,
       records AS row_count
FROM $quality_funnel
