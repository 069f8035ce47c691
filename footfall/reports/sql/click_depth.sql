-- Each page's fewest clicks from the home page.
WITH RECURSIVE links AS (SELECT DISTINCT source, target FROM clicks),
reached (page, depth, via) USING KEY (page) AS (
    SELECT '/', 0, NULL::varchar
    UNION ALL
    SELECT target, min(depth) + 1, min(source)
    FROM reached JOIN links ON source = page
    WHERE target NOT IN (SELECT page FROM recurring.reached)
    GROUP BY target
)
SELECT page, depth, via
FROM (SELECT source AS page FROM links UNION SELECT target FROM links)
LEFT JOIN reached USING (page)
