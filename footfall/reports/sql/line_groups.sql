-- The nine fields of each line with the layout.
SELECT line_id, ip_address, identity, user_name, time, request_line, status, size, referrer,
    user_agent, coalesce(day::varchar, 'other') AS date
FROM decoded_lines
WHERE has_layout
