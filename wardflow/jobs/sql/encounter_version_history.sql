WITH messages AS (
    SELECT DISTINCT message_id, $standardized(feed.encounter_id) AS encounter_id, change_kind, received_at,
           [$standardized(patient_id), $trimmed(encounter_date), $trimmed(admission_date), $trimmed(discharge_date),
            $standardized(encounter_type), $standardized(department), $standardized(primary_diagnosis),
            $standardized(severity_level), $standardized(is_admitted), $trimmed(length_of_stay_days)] AS texts
    FROM encounter_feed AS feed
), versions AS (
    SELECT *, row_number() OVER sent AS version_no, lead(received_at) OVER sent AS valid_to,
           lag(texts) OVER sent AS earlier,
           ['patient_id', 'encounter_date', 'admission_date', 'discharge_date', 'encounter_type', 'department',
            'primary_diagnosis', 'severity_level', 'is_admitted', 'length_of_stay_days'] AS names
    FROM messages
    WHERE encounter_id IS NOT NULL
    WINDOW sent AS (PARTITION BY encounter_id ORDER BY received_at, message_id)
)
SELECT message_id, encounter_id, version_no::INT AS version_no, change_kind, received_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current,
       if(version_no > 1,
          coalesce(array_to_string([names[i] FOR i IN range(1, 11) IF texts[i] IS DISTINCT FROM earlier[i]], ','), ''),
          NULL) AS changed_columns
FROM versions
