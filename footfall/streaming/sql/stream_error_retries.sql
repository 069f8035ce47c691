-- Each server error with the same call's first success in the next five minutes.
SELECT line_id, ip_address, path, instant AS failed_at, (
    SELECT min(retry.instant)
    FROM requests retry
    WHERE retry.ip_address = failure.ip_address AND retry.user_agent = failure.user_agent
        AND retry.path = failure.path AND retry.status[1] IN ('2', '3')
        AND retry.instant > failure.instant
        AND retry.instant <= failure.instant + INTERVAL 300 SECOND
) AS recovered_at
FROM requests failure
WHERE status[1] = '5'
