-- The share, errors and paths of each day's top five addresses.
WITH top AS (
    SELECT *, value / sum(value) OVER (PARTITION BY day) AS share
    FROM address_ranking
    QUALIFY rank <= 5
),
own_rows AS (
    SELECT *, count(path) OVER (PARTITION BY day, ip_address, path) AS uses
    FROM top JOIN dated_logs USING (day, ip_address)
)
SELECT day, rank, ip_address, value, share, count(*) FILTER (status[1] IN ('4', '5')) AS errors,
    count(DISTINCT path) AS paths, first(path ORDER BY uses DESC, path) AS top_path,
    max(uses) AS top_path_requests
FROM own_rows
GROUP BY ALL
