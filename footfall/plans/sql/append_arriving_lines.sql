-- The log table and the delivered requests.
SELECT ip_address, http_verb, path, date, device, status FROM user_logs
UNION ALL
SELECT ip_address, http_verb, path, date, device, status FROM requests
