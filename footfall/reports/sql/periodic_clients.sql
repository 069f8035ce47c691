-- The series of which four in five gaps lie within a tenth of the median gap.
WITH calls AS (
    SELECT *, (epoch(instant)
        - epoch(lag(instant) OVER (PARTITION BY ip_address, page ORDER BY instant)))::bigint AS gap
    FROM (SELECT DISTINCT ip_address, page, instant FROM requests)
),
series AS (
    SELECT ip_address, page, list(gap ORDER BY gap) FILTER (gap IS NOT NULL) AS lengths,
        count(gap) AS gaps, min(instant) AS first_at, max(instant) AS last_at
    FROM calls
    GROUP BY ALL
),
timed AS (SELECT *, lengths[(gaps + 1) // 2] AS period_seconds FROM series WHERE gaps >= 10)
SELECT ip_address, page, period_seconds, gaps,
    len(list_filter(lengths, lambda gap: 10 * abs(gap - period_seconds) <= period_seconds))
        AS steady_gaps,
    first_at, last_at
FROM timed
WHERE 5 * steady_gaps >= 4 * gaps
