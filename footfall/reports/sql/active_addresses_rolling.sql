-- Distinct addresses in the 1, 7 and 30 days ending on each day, and those first seen on it.
WITH active AS (
    SELECT DISTINCT ip_address, day, min(day) OVER (PARTITION BY ip_address) AS first_day
    FROM dated_logs
    WHERE ip_address IS NOT NULL
)
SELECT today AS day,
    count(DISTINCT ip_address) FILTER (day = today) AS active_1,
    count(DISTINCT ip_address) FILTER (day > today - 7) AS active_7,
    count(DISTINCT ip_address) AS active_30,
    count(DISTINCT ip_address) FILTER (first_day = today) AS new_addresses
FROM (SELECT DISTINCT day AS today FROM active)
JOIN active ON day BETWEEN today - 29 AND today
GROUP BY today
