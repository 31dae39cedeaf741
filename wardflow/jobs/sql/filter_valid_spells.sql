SELECT * FROM $parse_dates WHERE discharge_date >= coalesce(admission_date, discharge_date)
