-- The active addresses of each weekly cohort, by weeks since.
WITH active AS (
    SELECT DISTINCT ip_address, date_trunc('week', day)::date AS week
    FROM dated_logs
    WHERE ip_address IS NOT NULL
),
members AS (
    SELECT ip_address, min(week) AS cohort_week,
        count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active
    GROUP BY ip_address
)
SELECT cohort_week, ((week - cohort_week) // 7)::int AS weeks_later, count(*) AS active,
    cohort_size, count(*) / cohort_size AS retention
FROM active JOIN members USING (ip_address)
GROUP BY cohort_week, week, cohort_size
