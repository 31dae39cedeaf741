-- Expects "staffed": the arrivals per shift with staff_hours and staffing_basis.
WITH shares AS (
    SELECT *, shift <> 'untracked' AS tracked,
           nullif(sum(high_acuity_arrivals) FILTER (shift <> 'untracked') OVER (), 0) AS all_sick,
           if(tracked, staff_hours, NULL) / nullif(sum(staff_hours) FILTER (shift <> 'untracked') OVER (), 0) AS staff_share,
           if(tracked, high_acuity_arrivals, NULL) / all_sick AS high_acuity_share,
           sum(bed_days) OVER (PARTITION BY department) / nullif(sum(bed_days) OVER (), 0) AS bed_share,
           sum(high_acuity_bed_days) OVER (PARTITION BY department)
               / nullif(sum(high_acuity_bed_days) OVER (), 0) AS sick_bed_share
    FROM staffed
), gaps AS (
    SELECT *, high_acuity_share - staff_share AS gap, sqrt(staff_share * (1 - staff_share) / all_sick) AS spread
    FROM shares
)
SELECT department, day_type, shift, arrivals, high_acuity_arrivals, staffing_basis, staff_share, high_acuity_share,
       high_acuity_share / nullif(staff_share, 0) AS acuity_per_staff,
       gap / nullif(spread, 0) AS z_score,
       CASE WHEN gap > 0.1 * staff_share AND gap > 3 * spread THEN 'understaffed'
            WHEN -gap > 0.1 * staff_share AND -gap > 3 * spread THEN 'overstaffed'
            WHEN tracked THEN 'aligned' END AS verdict,
       bed_days, high_acuity_bed_days, sick_bed_share / nullif(bed_share, 0) AS acuity_per_bed
FROM gaps
