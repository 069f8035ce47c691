-- The five outside hosts with most requests per rolling week.
SELECT day, host, count(*) AS value,
    (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, host))::int AS rank
FROM (
    SELECT day + unnest(range(7))::int AS day,
        regexp_extract(
            translate(referrer, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '^https?://([^/?#:]*)', 1) AS host
    FROM requests
)
WHERE host NOT IN ('', 'www.site.example')
GROUP BY day, host
QUALIFY rank <= 5
