-- Each date's five devices with most rows.
SELECT date, device, count(*) AS value,
    (row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, device NULLS FIRST))::int AS rank
FROM user_logs
GROUP BY date, device
QUALIFY rank <= 5
