-- One profile per address over the log table and the delivered requests.
SELECT ip_address, min(day) AS first_day, max(day) AS last_day, count(*) AS requests,
    count(*) FILTER (status[1] IN ('4', '5')) AS errors,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
         ELSE 'unchanged' END AS change
FROM (
    SELECT ip_address, day, status, false AS is_new FROM dated_logs WHERE ip_address IS NOT NULL
    UNION ALL SELECT ip_address, day, status, true FROM requests
)
GROUP BY ip_address
