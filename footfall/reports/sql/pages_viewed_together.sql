-- The pairs and triples of pages in at least three, and half a percent, of all baskets.
WITH views AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY ip_address, date) AS basket,
        split_part(path, '?', 1) AS page
    FROM user_logs
    WHERE ip_address IS NOT NULL AND status = '200'
        AND path NOT LIKE '/static/%' AND path NOT LIKE '/api/%'
),
total AS (SELECT max(basket) FROM views),
common AS (SELECT * FROM views QUALIFY count(*) OVER (PARTITION BY page) * 200 >= (FROM total)),
pairs AS (
    SELECT basket, a.page AS page_a, b.page AS page_b
    FROM common a JOIN common b USING (basket)
    WHERE a.page < b.page
)
SELECT page_a, page_b, page_c, count(*) AS baskets, count(*) / (FROM total) AS support
FROM (
    SELECT page_a, page_b, page AS page_c FROM pairs JOIN common USING (basket) WHERE page_b < page
    UNION ALL SELECT page_a, page_b, NULL FROM pairs
)
GROUP BY page_a, page_b, page_c
HAVING count(*) >= 3 AND count(*) * 200 >= (FROM total)
