-- The pairs of addresses whose missed pages have a Jaccard similarity of 0.6.
WITH probes AS (
    SELECT *, count(*) OVER (PARTITION BY ip_address) AS size
    FROM (SELECT DISTINCT ip_address, page FROM requests WHERE status IN ('403', '404'))
    QUALIFY size >= 10
)
SELECT a.ip_address AS ip_a, b.ip_address AS ip_b, count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM probes a JOIN probes b ON a.page = b.page AND a.ip_address < b.ip_address
GROUP BY a.ip_address, b.ip_address, a.size, b.size
HAVING similarity >= 0.6
