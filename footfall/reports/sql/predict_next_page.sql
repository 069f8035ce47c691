-- Each page's three most clicked next pages before the test period, and their hits in it.
SELECT source AS page,
    (row_number() OVER (PARTITION BY source ORDER BY seen DESC, target))::int AS rank,
    target AS next_page, seen / sum(seen) OVER (PARTITION BY source) AS probability,
    (sum(test_hits) OVER (PARTITION BY source))::bigint AS test_clicks, test_hits
FROM (
    SELECT source, target, count(*) FILTER (day < DATE '2024-03-11') AS seen,
        count(*) FILTER (day >= DATE '2024-03-11') AS test_hits
    FROM clicks
    GROUP BY ALL
)
QUALIFY rank <= 3 AND seen > 0
