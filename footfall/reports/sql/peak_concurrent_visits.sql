-- The most visits open at any start of a visit, per UTC day.
WITH visits AS (
    SELECT started_at, max(instant) AS ended_at
    FROM visit_requests
    GROUP BY ip_address, user_agent, started_at
),
starts AS (
    SELECT moment, count(*) AS open, count(*) FILTER (started_at = moment) AS started
    FROM (SELECT DISTINCT started_at AS moment FROM visits)
    JOIN visits ON moment BETWEEN started_at AND ended_at
    GROUP BY moment
)
SELECT moment::date AS day, sum(started)::bigint AS started, max(open) AS peak,
    first(moment ORDER BY open DESC, moment) AS peak_at
FROM starts
GROUP BY day
