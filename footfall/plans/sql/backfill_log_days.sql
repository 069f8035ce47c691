-- The requests of the range, and the log rows of all days that have none of them.
WITH rebuilt AS (
    SELECT ip_address, http_verb, path, date, device, status
    FROM requests
    WHERE date BETWEEN '2024-02-11' AND '2024-02-25'
)
SELECT * FROM rebuilt
UNION ALL BY NAME
SELECT * FROM user_logs WHERE date NOT IN (SELECT date FROM rebuilt)
