WITH both_sides AS (
    SELECT * FROM $arrivals_per_shift
    UNION ALL BY NAME
    SELECT department, if(isodow(shift_date) <= 5, 'weekday', 'weekend') AS day_type, shift, staff_hours
    FROM $roster_shift_hours
    WHERE year(shift_date) = 2025
), staffed AS (
    SELECT department, day_type, shift, 'roster' AS staffing_basis, coalesce(sum(staff_hours), 0) AS staff_hours,
           coalesce(sum(COLUMNS('(.*arrivals|.*bed_days)')), 0)::BIGINT AS '\1'
    FROM both_sides
    GROUP BY department, day_type, shift
)
SELECT * FROM $staffing_verdicts
