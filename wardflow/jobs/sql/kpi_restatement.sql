(WITH snapshot AS (SELECT DATE '2026-01-01' AS as_of) SELECT * FROM $kpis_as_of)
UNION ALL
(WITH snapshot AS (SELECT DATE '2026-02-01' AS as_of) SELECT * FROM $kpis_as_of)
UNION ALL
(WITH snapshot AS (SELECT DATE '2026-03-01' AS as_of) SELECT * FROM $kpis_as_of)
UNION ALL
(WITH snapshot AS (SELECT DATE '2026-04-01' AS as_of) SELECT * FROM $kpis_as_of)
