-- Ten paths of 30 days, three statuses of one day and two verbs of 14 days.
SELECT dimension, day, entity, count(*) AS value,
    (row_number() OVER (
        PARTITION BY dimension, day ORDER BY count(*) DESC, entity NULLS FIRST))::int AS rank
FROM (
    SELECT 'path' AS dimension, 10 AS k, day + unnest(range(30))::int AS day, path AS entity
    FROM dated_logs
    UNION ALL SELECT 'status', 3, day, status FROM dated_logs
    UNION ALL SELECT 'http_verb', 2, day + unnest(range(14))::int, http_verb FROM dated_logs
)
GROUP BY dimension, k, day, entity
QUALIFY rank <= k
