-- The visits per device that have hits of the first steps at rising instants.
WITH RECURSIVE steps (step, page) AS (
    VALUES (1, '/'), (2, '/cart'), (3, '/checkout'), (4, '/checkout/done')
),
hits AS (
    SELECT device, (ip_address, user_agent, started_at) AS visit, step, instant
    FROM visit_requests JOIN steps USING (page)
    WHERE status[1] IN ('2', '3')
),
reached AS (
    SELECT * FROM hits WHERE step = 1
    UNION
    SELECT hits.*
    FROM reached JOIN hits
        ON hits.visit = reached.visit AND hits.step = reached.step + 1
        AND hits.instant > reached.instant
)
SELECT device, step, page, count(DISTINCT visit) AS visits,
    count(DISTINCT visit) / nullif(max(count(DISTINCT visit)) OVER (PARTITION BY device), 0)
        AS conversion
FROM (SELECT DISTINCT device, unnest([1, 2, 3, 4]) AS step FROM requests)
JOIN steps USING (step)
LEFT JOIN reached USING (device, step)
GROUP BY device, step, page
