WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN
               [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)', 1)]
           END AS fields
    FROM export_lines
), headers AS (
    SELECT file_name, line_text AS header_text, [$standardized(field) FOR field IN fields] AS names,
           ['encounter_id', 'patient_id', 'encounter_date', 'admission_date', 'discharge_date', 'encounter_type',
            'department', 'primary_diagnosis', 'severity_level', 'is_admitted', 'length_of_stay_days'] AS required
    FROM split WHERE line_no = 1
), judged AS (
    SELECT *,
           CASE WHEN names IS NULL
                  OR list_sort([name FOR name IN names IF name IN required]) <> list_sort(required) THEN 'bad_file'
                WHEN line_text = header_text THEN 'header'
                WHEN coalesce(line_text, '') = '' THEN 'blank'
                WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
                ELSE 'accepted' END AS status
    FROM split LEFT JOIN headers USING (file_name)
), aligned AS (
    SELECT *, if(status = 'accepted', [nullif(fields[list_position(names, name)], '') FOR name IN required], NULL) AS v
    FROM judged
)
SELECT file_name, line_no, status, v[1] AS encounter_id, v[2] AS patient_id, v[3] AS encounter_date,
       v[4] AS admission_date, v[5] AS discharge_date, v[6] AS encounter_type, v[7] AS department,
       v[8] AS primary_diagnosis, v[9] AS severity_level, v[10] AS is_admitted, v[11] AS length_of_stay_days
FROM aligned
