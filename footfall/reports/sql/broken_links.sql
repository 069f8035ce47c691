-- Referred requests for missing pages, per link.
WITH links AS (
    SELECT split_part(referrer, '?', 1) AS source, page,
        starts_with(source, 'https://www.site.example/') AS internal, count(*) AS hits,
        count(DISTINCT ip_address) AS addresses, min(instant) AS first_at, max(instant) AS last_at
    FROM requests
    WHERE status IN ('404', '410') AND referrer NOT IN ('', '-')
    GROUP BY source, page
)
SELECT *, (SELECT max(instant) FROM requests WHERE page = links.page AND status[1] = '2')
    AS last_served_at
FROM links
