-- Every device's rows per date, in order.
SELECT *,
    (row_number() OVER (PARTITION BY date ORDER BY value DESC, device NULLS FIRST))::int AS rank,
    row_number() OVER (ORDER BY date, value DESC, device NULLS FIRST) AS position
FROM (SELECT date, device, count(*) AS value FROM user_logs GROUP BY ALL)
