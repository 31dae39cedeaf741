SELECT raw.bronze_row_id,
       CASE WHEN copies.bronze_row_id IS NULL THEN 'rejected'
            WHEN copies.duplicate_rank > 1 THEN 'duplicate'
            WHEN year(copies.encounter_date) = 2025 THEN 'gold'
            ELSE 'silver_only' END AS outcome,
       copies.kept_row_id,
       kept.encounter_id AS published_encounter_id
FROM $bronze_row_ids AS raw
LEFT JOIN $ranked_copies AS copies ON raw.bronze_row_id = copies.bronze_row_id
LEFT JOIN $kept_rows AS kept ON copies.kept_row_id = kept.bronze_row_id
