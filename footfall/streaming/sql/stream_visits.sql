-- Each visit with its requests and errors.
SELECT ip_address, user_agent, started_at, max(instant) AS ended_at, count(*) AS requests,
    count(*) FILTER (status[1] IN ('4', '5')) AS errors
FROM visit_requests
GROUP BY ALL
