-- The earliest delivery of each line.
SELECT line_id, server, received_at, value, count(*) OVER line AS deliveries,
    max(received_at) OVER line AS last_received_at
FROM decoded_lines
WINDOW line AS (PARTITION BY line_id)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1
