-- The addresses in the top five on a day or on the day before.
SELECT day, ip_address, coalesce(value, 0) AS value, rank,
    coalesce(previous_value, 0) AS previous_value, previous_rank,
    CASE WHEN rank <= 5 AND previous_rank <= 5 THEN 'stayed' WHEN rank <= 5 THEN 'entered'
         ELSE 'left' END AS movement
FROM address_ranking
FULL JOIN (
    SELECT day + 1 AS day, ip_address, value AS previous_value, rank AS previous_rank
    FROM address_ranking
) USING (day, ip_address)
WHERE (rank <= 5 OR previous_rank <= 5) AND day IN (SELECT day FROM address_ranking)
