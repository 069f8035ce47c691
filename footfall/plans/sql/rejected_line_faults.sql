-- The lines that are no requests, by server and by the first fault that they show.
WITH spaced AS (
    SELECT *, regexp_replace(coalesce(value, ''), '[\t-\r\x{85}\p{Z}]+', ' ', 'g') AS line
    FROM decoded_lines
    WHERE day IS NULL
),
parts AS (
    SELECT *, regexp_extract(
        line, '^(\S+ \S+ \S+ \[)(?:[^\]]*\] "[^"]*" (.*))?', ['head', 'tail']) AS part
    FROM spaced
)
SELECT server,
    CASE WHEN time SIMILAR TO '\d{4}-(0[1-9]|1[0-2])-\d\dT[\d:]{8}(Z|[+-][\d:]+)' THEN 'iso_time'
         WHEN regexp_extract(time, '^\d\d?/(\w{4,})/', 1)
            IN (SELECT monthname(make_date(2000, n, 1)) FROM range(1, 13) months(n))
            THEN 'long_month'
         WHEN time SIMILAR TO '[^\t-\r\x{85}\p{Z}]+' THEN 'no_offset'
         WHEN has_layout THEN 'impossible_time'
         WHEN line IN ('', ' ') THEN 'blank'
         WHEN line LIKE ' %' THEN 'leading_space'
         WHEN line SIMILAR TO '(#|\[[a-z]+\]) .*' THEN 'server_message'
         WHEN line SIMILAR TO '\S+, .*' THEN 'address_list'
         WHEN line SIMILAR TO '([^ \[]+ ){4,9}\[.*' THEN 'extra_field'
         WHEN contains(line, '\"') THEN 'escaped_quote'
         WHEN part.tail SIMILAR TO '\p{Nd}{3} \S+' THEN 'no_agent'
         WHEN part.tail SIMILAR TO '\S+ .*' AND part.tail NOT SIMILAR TO '\p{Nd}{3} .*'
            THEN 'bad_status'
         WHEN part.head <> '' THEN 'cut_off'
         ELSE 'other' END AS fault,
    count(*) AS lines,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    min(line_id) AS example_line_id
FROM parts
GROUP BY server, fault
