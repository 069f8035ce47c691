-- Each miss leads to the next: the path's first request once the lifetime is over.
WITH RECURSIVE gets AS MATERIALIZED (
    SELECT path, instant, coalesce(bytes, 0) AS sent,
        row_number() OVER (PARTITION BY path ORDER BY instant, line_id, coalesce(bytes, 0)) AS place
    FROM requests
    WHERE http_verb = 'GET' AND status = '200'
),
runs AS (SELECT *, unnest([60, 3600, 86400]) AS ttl_seconds FROM gets),
links AS MATERIALIZED (
    SELECT runs.ttl_seconds, runs.path, runs.place, later.place AS following
    FROM runs
    ASOF JOIN (SELECT path, instant, min(place) AS place FROM gets GROUP BY ALL) later
        ON runs.path = later.path AND runs.instant + to_seconds(ttl_seconds) <= later.instant
),
misses AS (
    SELECT ttl_seconds, path, place FROM runs WHERE place = 1
    UNION ALL
    SELECT ttl_seconds, path, following FROM misses JOIN links USING (ttl_seconds, path, place)
)
SELECT ttl_seconds, instant::date AS day, count(*) AS requests, sum(sent)::bigint AS total_bytes,
    count(*) FILTER (missed IS NULL) AS hits,
    sum(if(missed, 0, sent))::bigint AS saved_bytes
FROM runs LEFT JOIN (SELECT *, true AS missed FROM misses) USING (ttl_seconds, path, place)
GROUP BY ALL
