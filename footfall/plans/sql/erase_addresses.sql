-- The log rows that no erasure demand covers.
SELECT * EXCLUDE (day)
FROM logs
WHERE NOT EXISTS (
    SELECT 1
    FROM erasure_requests demand
    WHERE demand.ip_address = logs.ip_address
        AND (first_day IS NULL OR first_day <= day) AND (last_day IS NULL OR day <= last_day)
)
