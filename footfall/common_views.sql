-- Views that the SQL definitions share.
WITH
-- Every line with its nine fields, all empty if it lacks the layout.
-- In the patterns, ~ stands for the characters of Unicode white space.
split_lines AS (
    SELECT *, regexp_extract(
        coalesce(value, ''),
        replace(
            '^([^~]+)[~]+([^~]+)[~]+([^~]+)[~]+\[([^\]]+)\][~]+"([^"]*)"[~]+(\p{Nd}{3})[~]+'
            || '([^~]+)[~]+"([^"]*)"[~]+"([^"]*)"',
            '~', '\t-\r\x{85}\p{Z}'),
        ['ip_address', 'identity', 'user_name', 'time', 'request_line', 'status', 'size',
         'referrer', 'user_agent']) AS field
    FROM access_lines
),
timed_lines AS (
    SELECT *,
        regexp_extract(
            field.time,
            '^(\d\d| ?\d)/([A-Za-z]{3})/(\d{4}):(\d\d?):(\d\d?):(\d\d?)[\t-\r\x{85}\p{Z}]+'
            || '(Z|[+-]\d{4}|[+-]\d{6}|[+-]\d\d:\d\d|[+-]\d\d:\d\d:\d\d)$',
            ['d', 'mon', 'y', 'h', 'm', 's', 'zone']) AS t,
        rpad(replace(t['zone'][2:], ':', ''), 6, '0') AS zone_digits,
        regexp_extract_all(field.request_line, '[^\t-\r\x{85}\p{Z}]+') AS words
    FROM split_lines
),
-- Every line, decoded. day is null unless the line is a request.
decoded_lines AS (
    SELECT line_id, server, make_timestamp(epoch_us(received_at)) AS received_at, value,
        field.*,
        field.status <> '' AS has_layout,
        CASE WHEN t.y > '0000' AND try_cast(t.h AS int) < 24 AND try_cast(t.m AS int) < 60
                AND try_cast(t.s AS int) < 60 AND zone_digits[1:2] < '24'
                AND zone_digits[3:4] < '60' AND zone_digits[5:6] < '60'
            THEN try_strptime(trim(t.d) || ' ' || t.mon || ' ' || t.y, '%d %b %Y')::date
        END AS day,
        (if(t.zone[1] = '-', -1, 1) * (zone_digits[1:2]::int * 3600 + zone_digits[3:4]::int * 60
            + zone_digits[5:6]::int))::int AS offset_seconds,
        day::timestamp + to_seconds(try_cast(t.h AS int) * 3600 + try_cast(t.m AS int) * 60
            + try_cast(t.s AS int) - offset_seconds) AS instant,
        coalesce(words[1], 'other') AS http_verb,
        coalesce(words[2], 'other') AS path,
        coalesce(words[3], 'other') AS protocol
    FROM timed_lines
),
requests AS (
    SELECT *,
        day::varchar AS date,
        split_part(path, '?', 1) AS page,
        CASE WHEN regexp_full_match(size, '[0-9]{1,15}') THEN size::bigint END AS bytes,
        CASE WHEN contains(lower(user_agent), 'mobile') THEN 'mobile'
             WHEN contains(lower(user_agent), 'tablet') THEN 'tablet'
             WHEN contains(lower(user_agent), 'web') THEN 'desktop'
             ELSE 'other' END AS device
    FROM decoded_lines
    WHERE day IS NOT NULL
),
-- The log table with its date as a day, null if it is malformed.
logs AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
            THEN try_cast(date AS date) END AS day
    FROM user_logs
),
dated_logs AS (SELECT * FROM logs WHERE day IS NOT NULL),
-- Each day's addresses in the order of their row counts.
address_ranking AS (
    SELECT day, ip_address, count(*) AS value,
        (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, ip_address))::int AS rank
    FROM dated_logs
    WHERE ip_address IS NOT NULL
    GROUP BY day, ip_address
),
-- Requests with the start of their visit.
visit_requests AS (
    SELECT *, max(CASE WHEN pause IS NULL OR pause > 1800 THEN instant END)
        OVER (PARTITION BY ip_address, user_agent ORDER BY instant) AS started_at
    FROM (
        SELECT *, epoch(instant) - epoch(lag(instant)
            OVER (PARTITION BY ip_address, user_agent ORDER BY instant)) AS pause
        FROM requests
    )
),
clicks AS (
    SELECT day, page AS target,
        split_part(referrer[length('https://www.site.example/'):], '?', 1) AS source
    FROM requests
    WHERE http_verb = 'GET' AND status IN ('200', '304')
        AND page NOT LIKE '/static/%' AND page NOT LIKE '/api/%'
        AND starts_with(referrer, 'https://www.site.example/') AND source <> page
)
