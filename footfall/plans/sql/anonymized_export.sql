-- The log rows with IPv4 subnets for addresses and pages for paths.
SELECT
    CASE WHEN regexp_full_match(ip_address || '.', '((\d|[1-9]\d|1\d\d|2[0-4]\d|25[0-5])\.){4}')
        THEN regexp_replace(ip_address, '\d+$', '0') END AS subnet,
    http_verb, string_split(path, '?')[1] AS page, date, device, status
FROM user_logs
