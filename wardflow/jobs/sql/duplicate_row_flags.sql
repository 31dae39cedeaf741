SELECT bronze_row_id, duplicate_rank, set_size, (duplicate_rank > 1)::INT AS duplicate_row_flag FROM $ranked_copies
