-- Each hour against the median of the same hour on the seven days before.
WITH hours AS (
    SELECT hour_start, count(instant) AS requests
    FROM (
        SELECT day + to_hours(unnest(range(24))) AS hour_start
        FROM (SELECT DISTINCT instant::date AS day FROM requests)
    )
    LEFT JOIN requests ON date_trunc('hour', instant) = hour_start
    GROUP BY hour_start
)
SELECT h.hour_start, h.requests,
    if(count(before.requests) = 7, median(before.requests), NULL)::bigint AS baseline,
    CASE WHEN baseline IS NULL THEN 'unknown'
         WHEN h.requests >= 20 AND h.requests > 3 * baseline THEN 'spike'
         WHEN baseline >= 20 AND baseline > 3 * h.requests THEN 'drop'
         ELSE 'normal' END AS verdict
FROM hours h
LEFT JOIN hours before ON hour(before.hour_start) = hour(h.hour_start)
    AND h.hour_start::date - before.hour_start::date BETWEEN 1 AND 7
GROUP BY h.hour_start, h.requests
