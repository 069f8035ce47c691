-- The five addresses with most rows in the seven days ending on each day.
SELECT ip_address, week_end AS "timestamp", count(*) AS value,
    (row_number() OVER (PARTITION BY week_end ORDER BY count(*) DESC, ip_address NULLS FIRST))::int
        AS rank
FROM (SELECT ip_address, day + unnest(range(7))::int AS week_end FROM dated_logs)
GROUP BY ip_address, week_end
QUALIFY rank <= 5
