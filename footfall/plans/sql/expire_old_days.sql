-- Requests per date, device and status, with the tier in which they end up.
SELECT date, device, status, count(*) AS requests,
    if(day < DATE '2024-01-01', 'summary', 'detail') AS tier
FROM logs
GROUP BY date, day, device, status
