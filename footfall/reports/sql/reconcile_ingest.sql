-- What became of the lines of each server and day of arrival.
SELECT server, received_at::date AS arrival_day, count(*) AS delivered,
    count(*) FILTER (NOT has_layout) AS no_match,
    count(*) FILTER (has_layout AND day IS NULL) AS bad_time, count(day) AS requests,
    count(*) FILTER (delay > 3600) AS late, max(delay) AS max_delay_seconds
FROM (SELECT *, (floor(epoch(received_at)) - epoch(instant))::bigint AS delay FROM decoded_lines)
GROUP BY ALL
