WITH entries AS (
    SELECT entry_id, staff_id, staff_hours, $department_of(entry.department) AS department,
           $parsed_date(entry.shift_date) AS shift_date, $standardized(entry.shift) AS shift
    FROM staff_roster AS entry
), standing AS (
    SELECT *
    FROM entries
    WHERE shift_date IS NOT NULL AND shift IN ('night', 'day', 'evening') AND staff_hours BETWEEN 0 AND 24
    QUALIFY staff_id IS NULL OR entry_id = max(entry_id) OVER (PARTITION BY staff_id, shift_date, shift)
)
SELECT department, shift_date, shift, count(*) AS duties, sum(staff_hours) AS staff_hours
FROM standing
WHERE staff_hours > 0
GROUP BY ALL
