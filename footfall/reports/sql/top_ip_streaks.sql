-- Runs of consecutive days in the top five.
SELECT ip_address, min(day) AS first_day, max(day) AS last_day, count(*)::int AS days,
    min(rank) AS best_rank, sum(value)::bigint AS requests
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY ip_address ORDER BY day))::int AS streak
    FROM address_ranking
    WHERE rank <= 5
)
GROUP BY ip_address, streak
