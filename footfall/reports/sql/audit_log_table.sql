-- The faulty rows of each date, by fault.
SELECT date, day IS NOT NULL AS valid_date, count(*) AS row_count,
    count(*) FILTER (has_null) AS with_null, count(*) FILTER (odd_address) AS bad_address,
    count(*) FILTER (odd_device) AS bad_device, count(*) FILTER (odd_status) AS bad_status,
    count(*) FILTER (NOT (has_null OR odd_address OR odd_device OR odd_status)) AS clean_rows
FROM (
    SELECT *, ip_address || http_verb || path || date || device || status IS NULL AS has_null,
        ip_address = '' OR regexp_matches(ip_address, '[\t-\r\x{85}\p{Z}]') AS odd_address,
        device NOT IN ('mobile', 'tablet', 'desktop', 'other') AS odd_device,
        NOT regexp_full_match(status, '[0-9]{3}') AS odd_status
    FROM logs
)
GROUP BY date, day
