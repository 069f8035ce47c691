-- The four top-five lists of the log table's real days and the delivered requests together.
WITH counted AS (
    SELECT day, ip_address, device FROM dated_logs
    UNION ALL SELECT day, ip_address, device FROM requests
),
weeks AS (SELECT *, day + unnest(range(7))::int AS week_end FROM counted)
SELECT metric, day::varchar AS day, entity, count(*) AS value,
    (row_number() OVER (PARTITION BY metric, day ORDER BY count(*) DESC, entity NULLS FIRST))::int
        AS rank
FROM (
    SELECT 'top_ips_daily' AS metric, day, ip_address AS entity FROM counted
    UNION ALL SELECT 'top_devices_daily', day, device FROM counted
    UNION ALL SELECT 'top_ips_weekly', week_end, ip_address FROM weeks
    UNION ALL SELECT 'top_devices_weekly', week_end, device FROM weeks
)
GROUP BY metric, day, entity
QUALIFY rank <= 5
