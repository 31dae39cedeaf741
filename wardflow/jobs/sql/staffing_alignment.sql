WITH staffed AS (SELECT *, arrivals AS staff_hours, 'assumed_from_arrivals' AS staffing_basis FROM $arrivals_per_shift)
SELECT * FROM $staffing_verdicts
