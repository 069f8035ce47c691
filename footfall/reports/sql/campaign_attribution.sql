-- Landings per campaign, and the orders whose client had last landed on it, within seven days.
WITH landings AS (
    SELECT *, regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?utm_campaign=([^&]*)', 1) AS campaign
    FROM requests
    WHERE campaign <> ''
),
orders AS (
    SELECT (
        SELECT campaign
        FROM landings
        WHERE ip_address = done.ip_address AND user_agent = done.user_agent
            AND instant BETWEEN done.instant - INTERVAL 7 DAY AND done.instant
        ORDER BY instant DESC, campaign
        LIMIT 1
    ) AS campaign
    FROM requests done
    WHERE page = '/checkout/done' AND status LIKE '2%'
)
SELECT campaign, count(*) FILTER (landed) AS landings, count(*) FILTER (NOT landed) AS orders,
    count(*) FILTER (NOT landed) / nullif(count(*) FILTER (landed), 0) AS orders_per_landing
FROM (SELECT campaign, true AS landed FROM landings UNION ALL SELECT campaign, false FROM orders)
GROUP BY campaign
