-- One row per distinct line number and text among the requests.
SELECT DISTINCT ON (line_id, value) line_id, ip_address, http_verb, path, date, device, status
FROM requests
