SELECT * FROM $kpi_results WHERE kpi_name = 'kpi_6'
