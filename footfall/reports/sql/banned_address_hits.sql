-- The requests that lie within a ban of their address.
SELECT ip_address, count(DISTINCT n) AS hits, count(DISTINCT n) FILTER (status[1] = '2') AS served,
    min(instant) AS first_at, max(instant) AS last_at, count(DISTINCT ban_id) AS bans
FROM (SELECT *, row_number() OVER () AS n FROM requests)
JOIN address_bans USING (ip_address)
WHERE epoch_us(starts_at) <= epoch_us(instant)
    AND (ends_at IS NULL OR epoch_us(instant) < epoch_us(ends_at))
GROUP BY ip_address
