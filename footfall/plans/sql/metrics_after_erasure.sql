-- The four top-five lists of the log rows that no erasure demand covers.
WITH kept AS (
    SELECT * FROM logs
    WHERE NOT EXISTS (
        FROM erasure_requests demand
        WHERE demand.ip_address = logs.ip_address
            AND (first_day IS NULL OR first_day <= day) AND (last_day IS NULL OR last_day >= day)
    )
),
weeks AS (SELECT *, (day + unnest(range(7))::int)::varchar AS week_end FROM kept WHERE day NOTNULL)
SELECT metric, day, entity, count(*) AS value,
    (row_number() OVER (PARTITION BY metric, day ORDER BY count(*) DESC, entity NULLS FIRST))::int
        AS rank
FROM (
    SELECT 'top_ips_daily' AS metric, date AS day, ip_address AS entity FROM kept
    UNION ALL SELECT 'top_devices_daily', date, device FROM kept
    UNION ALL SELECT 'top_ips_weekly', week_end, ip_address FROM weeks
    UNION ALL SELECT 'top_devices_weekly', week_end, device FROM weeks
)
GROUP BY metric, day, entity
QUALIFY rank <= 5
