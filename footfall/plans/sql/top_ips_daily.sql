-- Each date's five addresses with most rows.
SELECT date, ip_address, count(*) AS value,
    (row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, ip_address NULLS FIRST))::int
        AS rank
FROM user_logs
GROUP BY date, ip_address
QUALIFY rank <= 5
