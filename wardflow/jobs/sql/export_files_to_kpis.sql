WITH raw_encounters AS (SELECT * FROM $export_file_ingest WHERE status = 'accepted')
SELECT * FROM $kpi_results
