-- The peak and the 274th of each UTC day's 288 five-minute sums.
WITH slots AS (
    SELECT day, day + to_minutes(5 * unnest(range(288))) AS slot
    FROM (SELECT DISTINCT instant::date AS day FROM requests)
),
sums AS (
    SELECT slots.day, slot, coalesce(sum(bytes), 0)::bigint AS sent, count(instant) > 0 AS busy
    FROM slots LEFT JOIN requests ON time_bucket(INTERVAL 5 MINUTE, instant) = slot
    GROUP BY slots.day, slot
)
SELECT day, sum(sent)::bigint AS total_bytes, max(sent) AS peak_bytes,
    first(slot ORDER BY sent DESC, slot) AS peak_at, list(sent ORDER BY sent)[274] AS p95_bytes,
    (count(*) FILTER (busy))::int AS busy_slots
FROM sums
GROUP BY day
