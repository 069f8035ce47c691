-- Each day's leaders beside their place among the week's leaders.
WITH entities AS (
    SELECT 'ip' AS kind, day, ip_address AS entity FROM dated_logs
    UNION ALL SELECT 'device', day, device FROM dated_logs
),
top AS (
    SELECT *, (row_number() OVER (
        PARTITION BY weekly, kind, day ORDER BY value DESC, entity NULLS FIRST))::int AS rank
    FROM (
        SELECT *, count(*) AS value
        FROM (
            SELECT false AS weekly, * FROM entities
            UNION ALL SELECT true, kind, day + unnest(range(7))::int, entity FROM entities
        )
        GROUP BY ALL
    )
    QUALIFY rank <= 5
)
SELECT d.kind, d.day, d.entity, d.value AS daily_value, d.rank AS daily_rank,
    w.value AS weekly_value, w.rank AS weekly_rank
FROM top d
LEFT JOIN top w
    ON w.weekly AND w.kind = d.kind AND w.day = d.day AND w.entity IS NOT DISTINCT FROM d.entity
WHERE NOT d.weekly
