-- The address days that are half misses, on at least ten pages.
WITH used AS (
    SELECT *, split_part(path, '?', 1) AS page, status IN ('403', '404') AS miss,
        bool_or(status[1] = '2') OVER (PARTITION BY split_part(path, '?', 1)) AS ever_served
    FROM dated_logs
    WHERE ip_address IS NOT NULL AND path IS NOT NULL
)
SELECT ip_address, day, count(*) AS requests, count(*) FILTER (miss) AS misses,
    count(DISTINCT page) FILTER (miss) AS missed_pages,
    count(DISTINCT page) FILTER (miss AND ever_served IS NOT TRUE) AS never_served
FROM used
GROUP BY ip_address, day
HAVING missed_pages >= 10 AND misses * 2 >= count(*)
