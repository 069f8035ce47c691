-- The requests in the columns of the log table.
SELECT ip_address, http_verb, path, date, device, status FROM requests
