-- Every address's rows per date, in order.
SELECT *,
    (row_number() OVER (PARTITION BY date ORDER BY value DESC, ip_address NULLS FIRST))::int
        AS rank,
    row_number() OVER (ORDER BY date, value DESC, ip_address NULLS FIRST) AS position
FROM (SELECT date, ip_address, count(*) AS value FROM user_logs GROUP BY ALL)
