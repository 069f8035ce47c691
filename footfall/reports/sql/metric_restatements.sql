-- The ranks at which the list of noon the next day differs from the final one.
WITH first_list AS (
    SELECT day, ip_address AS first_ip, count(*) AS first_value,
        (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, ip_address))::int AS rank
    FROM requests
    WHERE received_at < day + INTERVAL 36 HOUR
    GROUP BY day, ip_address
),
final_list AS (
    SELECT day, ip_address AS final_ip, count(*) AS final_value,
        (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, ip_address))::int AS rank
    FROM requests
    GROUP BY day, ip_address
)
SELECT day, rank, first_ip, first_value, final_ip, final_value
FROM final_list LEFT JOIN first_list USING (day, rank)
WHERE rank <= 5 AND (first_ip IS DISTINCT FROM final_ip OR first_value <> final_value)
