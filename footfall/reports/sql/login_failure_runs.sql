-- Runs of at least five failed logins, each with the success that follows it in time.
WITH attempts AS (
    SELECT ip_address, instant, user_name, status = '302' AS success, row_number() OVER turn AS n,
        lag(status) OVER turn = '401' AND instant <= lag(instant) OVER turn + INTERVAL 600 SECOND
            AS continues
    FROM requests
    WHERE http_verb = 'POST' AND page = '/login' AND status IN ('401', '302')
    WINDOW turn AS (PARTITION BY ip_address ORDER BY instant, line_id, status DESC, user_name)
)
SELECT ip_address, min(instant) AS first_at, max(instant) FILTER (NOT success) AS last_at,
    count(*) FILTER (NOT success) AS failures, max(instant) FILTER (success) AS success_at,
    max(user_name) FILTER (success) AS user_name
FROM (
    SELECT *, max(if(continues, 0, n)) OVER (PARTITION BY ip_address ORDER BY n) AS run
    FROM attempts
)
GROUP BY ip_address, run
HAVING failures >= 5
