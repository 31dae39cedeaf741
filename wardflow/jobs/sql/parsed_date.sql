try_strptime(
    regexp_extract($trimmed(@),
                   '^[[:space:]]*(\d\d?-\d\d?-([1-9]\d{0,3}|0[1-9]\d{0,2}|00[1-9]\d?|000[1-9]))[[:space:]]*$', 1),
    '%d-%m-%Y')::DATE
