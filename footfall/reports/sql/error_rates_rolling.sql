-- Errors per day and device, and over the week up to that day.
WITH daily AS (
    SELECT day, device, count(*) AS requests, count(*) FILTER (status[1] = '4') AS client_errors,
        count(*) FILTER (status[1] = '5') AS server_errors,
        (client_errors + server_errors) / count(*) AS error_rate
    FROM dated_logs
    GROUP BY day, device
)
SELECT d.*, sum(w.requests)::bigint AS week_requests,
    sum(w.client_errors + w.server_errors) / sum(w.requests) AS week_error_rate
FROM daily d
JOIN daily w ON w.device IS NOT DISTINCT FROM d.device AND w.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
