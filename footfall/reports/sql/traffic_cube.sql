-- Requests and addresses for every subset of four columns.
SELECT grouping(date, device, http_verb, status)::int AS rolled_up, date, device, http_verb, status,
    count(*) AS requests, count(DISTINCT ip_address) AS addresses
FROM user_logs
GROUP BY CUBE (date, device, http_verb, status)
HAVING count(*) > 0
