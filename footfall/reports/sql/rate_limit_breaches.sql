-- The requests that were more than the 30th of their address within 60 seconds.
SELECT ip_address, instant::date AS day, count(*) AS over_limit, min(instant) AS first_at,
    max(load) AS peak_load
FROM (
    SELECT ip_address, instant, count(*) OVER (
        PARTITION BY ip_address ORDER BY instant RANGE INTERVAL 59 SECOND PRECEDING) AS load
    FROM requests
)
WHERE load > 30
GROUP BY ALL
