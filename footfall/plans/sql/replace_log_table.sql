-- The requests with a typed date, status and size.
SELECT ip_address, http_verb, path, day AS date, try_cast(status AS int) AS status, bytes
FROM requests
