-- The sliding hours with at least three server errors that make a tenth of the requests.
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS requests,
    count(*) FILTER (status[1] = '5') AS errors, errors / count(*) AS error_rate
FROM (
    SELECT status,
        time_bucket(INTERVAL 15 MINUTE, instant) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM requests
)
GROUP BY window_start
HAVING errors >= 3 AND errors * 10 >= count(*)
