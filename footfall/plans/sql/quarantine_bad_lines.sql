-- The lines that are no requests.
SELECT line_id, server, value, if(has_layout, 'bad_time', 'no_match') AS reason
FROM decoded_lines
WHERE day IS NULL
