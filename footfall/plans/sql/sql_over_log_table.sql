-- Requests and addresses per date, verb and status in two weeks.
SELECT date, http_verb, status, count(*) AS requests, count(DISTINCT ip_address) AS addresses
FROM user_logs
WHERE date BETWEEN '2024-01-08' AND '2024-01-21'
GROUP BY ALL
