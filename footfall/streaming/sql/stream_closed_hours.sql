-- Requests per hour and device, by whether they came within three hours of its start.
SELECT hour_start, device, count(*) FILTER (in_time) AS on_time,
    count(DISTINCT ip_address) FILTER (in_time) AS addresses, count(*) FILTER (NOT in_time) AS late
FROM (
    SELECT *, date_trunc('hour', instant) AS hour_start,
        received_at < hour_start + INTERVAL 3 HOUR AS in_time
    FROM requests
)
GROUP BY hour_start, device
