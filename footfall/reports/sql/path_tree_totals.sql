-- Totals for every leading run of path segments.
WITH split AS (
    SELECT ip_address, regexp_extract_all(split_part(path, '?', 1), '[^/]+') AS names
    FROM user_logs
    WHERE starts_with(path, '/')
)
SELECT concat('/', array_to_string(names[:depth], '/')) AS prefix, depth::int AS depth,
    count(*) AS requests, count(*) FILTER (depth = len(names)) AS own_requests,
    count(DISTINCT ip_address) AS addresses
FROM (SELECT *, unnest(range(len(names) + 1)) AS depth FROM split)
GROUP BY ALL
