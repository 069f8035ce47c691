-- Every device's rows per rolling week, in order.
SELECT device, week_end AS "timestamp", count(*) AS value,
    (row_number() OVER (PARTITION BY week_end ORDER BY count(*) DESC, device NULLS FIRST))::int
        AS rank,
    row_number() OVER (ORDER BY week_end, count(*) DESC, device NULLS FIRST) AS position
FROM (SELECT device, day + unnest(range(7))::int AS week_end FROM dated_logs)
GROUP BY device, week_end
