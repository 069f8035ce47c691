-- Each server's pauses of over 30 minutes, and the other servers' lines within them.
WITH pauses AS (
    SELECT server, lag(received_at) OVER (PARTITION BY server ORDER BY received_at) AS silent_from,
        received_at AS silent_until
    FROM decoded_lines
    WHERE server IS NOT NULL
    QUALIFY silent_until > silent_from + INTERVAL 30 MINUTE
)
SELECT pauses.*, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS seconds,
    count(*) FILTER (other.server <> pauses.server) AS rows_elsewhere
FROM pauses
LEFT JOIN decoded_lines other
    ON other.received_at > silent_from AND other.received_at < silent_until
GROUP BY ALL
