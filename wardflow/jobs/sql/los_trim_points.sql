WITH RECURSIVE remaining AS (
    SELECT department, primary_diagnosis, list(length_of_stay_days::HUGEINT) AS lengths, lengths AS kept, 0 AS trims
    FROM $gold_stays
    GROUP BY department, primary_diagnosis
    UNION ALL
    SELECT department, primary_diagnosis, lengths, shorter, trims + 1
    FROM (SELECT *, [x FOR x IN kept IF n * x <= s OR (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)] AS shorter
          FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([x * x FOR x IN kept]) AS q FROM remaining))
    WHERE len(shorter) < n
)
SELECT department, primary_diagnosis, len(lengths) AS stays, len(kept) AS kept_stays, trims AS rounds,
       longest::INT AS trim_point_days, list_avg(kept) AS trimmed_mean_los,
       list_sum([greatest(x - longest, 0) FOR x IN lengths])::BIGINT AS excess_bed_days
FROM (SELECT *, list_max(kept) AS longest FROM remaining)
QUALIFY trims = max(trims) OVER (PARTITION BY department, primary_diagnosis)
