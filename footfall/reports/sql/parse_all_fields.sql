-- The requests with all fields typed.
SELECT line_id, ip_address, nullif(identity, '-') AS identity, nullif(user_name, '-') AS user_name,
    instant, offset_seconds, http_verb, path, protocol, status, bytes,
    nullif(referrer, '-') AS referrer, nullif(user_agent, '-') AS user_agent
FROM requests
