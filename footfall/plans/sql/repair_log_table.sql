-- Every log row: mended if that makes it sound, else as it was, with the first check it fails.
WITH mended AS (
    SELECT *,
        regexp_replace(ip_address, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS address,
        translate(device, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS kind,
        if(date SIMILAR TO '\d\d-\d\d-\d\d', '20' || date, date) AS day
    FROM user_logs
),
judged AS (
    SELECT *,
        CASE WHEN ip_address || http_verb || path || date || device || status IS NULL THEN 'missing'
             WHEN day NOT SIMILAR TO '\d{4}-\d\d-\d\d' OR day < '0001'
                OR try_cast(day AS date) IS NULL THEN 'date'
             WHEN address NOT SIMILAR TO '[^\t-\r\x{85}\p{Z}]+' THEN 'address'
             WHEN kind NOT IN ('mobile', 'tablet', 'desktop', 'other') THEN 'device'
             WHEN status NOT SIMILAR TO '\p{Nd}{3}' THEN 'status' END AS fault
    FROM mended
)
SELECT address AS ip_address, http_verb, path, day AS date, kind AS device, status, fault
FROM judged WHERE fault IS NULL
UNION ALL
SELECT ip_address, http_verb, path, date, device, status, fault FROM judged WHERE fault IS NOT NULL
