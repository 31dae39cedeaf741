SELECT * FROM $gold_build WHERE readmission_eligible_flag = 1
