SELECT DATE '2025-01-01' + range::INT AS day FROM range(365)
