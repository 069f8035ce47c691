-- The five networks with most rows per day, by the smallest block around each address.
WITH numbers AS (
    SELECT text, list_reduce(string_split(text, '.')::bigint[], lambda a, b: a * 256 + b) AS number
    FROM (
        SELECT ip_address AS text FROM user_logs
        UNION SELECT split_part(cidr, '/', 1) FROM ip_blocks
    )
    WHERE regexp_full_match(text || '.', '((\d|[1-9]\d|1\d\d|2[0-4]\d|25[0-5])\.){4}')
),
blocks AS (
    SELECT network, number AS start, 2 ** (32 - split_part(cidr, '/', 2)::int) AS size
    FROM ip_blocks JOIN numbers ON text = split_part(cidr, '/', 1)
),
owners AS (
    SELECT text AS ip_address, network AS owner
    FROM numbers JOIN blocks ON number >= start AND number < start + size
    QUALIFY size = min(size) OVER (PARTITION BY text)
)
SELECT day, network, count(*) AS value, count(DISTINCT ip_address) AS addresses,
    (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, network))::int AS rank
FROM (
    SELECT *, coalesce(owner, 'unknown') AS network
    FROM dated_logs LEFT JOIN owners USING (ip_address)
)
GROUP BY day, network
QUALIFY rank <= 5
