-- The ten routes with most rows per day.
SELECT day, route, count(*) AS value, count(DISTINCT ip_address) AS addresses,
    (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, route))::int AS rank
FROM (
    SELECT *, array_to_string(
        [if(regexp_full_match(name, '\d+'), ':id', name)
            FOR name IN string_split(split_part(path, '?', 1), '/')], '/') AS route
    FROM dated_logs
    WHERE path IS NOT NULL
)
GROUP BY day, route
QUALIFY rank <= 10
