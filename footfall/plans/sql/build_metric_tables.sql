-- The four top-five lists of the log table.
WITH weeks AS (SELECT *, (day + unnest(range(7))::int)::varchar AS week_end FROM dated_logs)
SELECT metric, day, entity, count(*) AS value,
    (row_number() OVER (PARTITION BY metric, day ORDER BY count(*) DESC, entity NULLS FIRST))::int
        AS rank
FROM (
    SELECT 'top_ips_daily' AS metric, date AS day, ip_address AS entity FROM user_logs
    UNION ALL SELECT 'top_devices_daily', date, device FROM user_logs
    UNION ALL SELECT 'top_ips_weekly', week_end, ip_address FROM weeks
    UNION ALL SELECT 'top_devices_weekly', week_end, device FROM weeks
)
GROUP BY metric, day, entity
QUALIFY rank <= 5
