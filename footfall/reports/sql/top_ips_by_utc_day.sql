-- The five addresses with most requests per UTC day.
SELECT utc AS day, ip_address, count(*) AS value, count(*) FILTER (written <> utc) AS shifted,
    (row_number() OVER (PARTITION BY utc ORDER BY count(*) DESC, ip_address))::int AS rank
FROM (SELECT ip_address, day AS written, instant::date AS utc FROM requests)
GROUP BY utc, ip_address
QUALIFY rank <= 5
