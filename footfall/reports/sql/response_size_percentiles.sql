-- Nearest-rank percentiles of the response size per day and device.
SELECT day, device, len(sizes) AS responses, list_sum(sizes)::bigint AS total_bytes,
    sizes[(responses * 50 + 99) // 100] AS p50, sizes[(responses * 95 + 99) // 100] AS p95,
    sizes[(responses * 99 + 99) // 100] AS p99, sizes[-1] AS max_bytes
FROM (
    SELECT day, device, list(bytes ORDER BY bytes) AS sizes
    FROM requests
    WHERE bytes IS NOT NULL
    GROUP BY ALL
)
