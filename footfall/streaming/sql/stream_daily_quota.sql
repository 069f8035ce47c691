-- The 50th request of each address and day.
SELECT ip_address, day, list(instant ORDER BY instant)[50] AS reached_at, count(*) AS requests
FROM requests
GROUP BY ip_address, day
HAVING count(*) >= 50
