-- The five devices with most rows in the seven days ending on each day.
SELECT device, week_end AS "timestamp", count(*) AS value,
    (row_number() OVER (PARTITION BY week_end ORDER BY count(*) DESC, device NULLS FIRST))::int
        AS rank
FROM (SELECT device, day + unnest(range(7))::int AS week_end FROM dated_logs)
GROUP BY device, week_end
QUALIFY rank <= 5
