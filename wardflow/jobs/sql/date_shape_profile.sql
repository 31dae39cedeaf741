SELECT column_name,
       regexp_replace(regexp_replace($trimmed(value), '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS row_count,
       count($parsed_date(value)) AS parsed_rows,
       min($trimmed(value)) AS example
FROM $raw_values
WHERE column_name LIKE '%_date'
GROUP BY ALL
