-- The ten most used terms of each query parameter.
WITH pieces AS (
    SELECT ip_address, regexp_extract(piece, '(?s)^([^=]*)=?(.*)', ['name', 'text']) AS piece
    FROM (
        SELECT ip_address, unnest(string_split(path[instr(path, '?') + 1:], '&')) AS piece
        FROM user_logs
        WHERE contains(path, '?')
    )
),
terms AS (
    SELECT ip_address, piece.name AS parameter, coalesce(
        CASE WHEN regexp_full_match(piece.text, '([^%]|%[0-9A-Fa-f]{2})*')
            THEN try(url_decode(replace(piece.text, '+', ' '))) END,
        piece.text) AS term
    FROM pieces
    WHERE piece.name <> ''
)
SELECT parameter, term, count(*) AS uses, count(DISTINCT ip_address) AS addresses,
    (row_number() OVER (PARTITION BY parameter ORDER BY count(*) DESC, term))::int AS rank
FROM terms
GROUP BY parameter, term
QUALIFY rank <= 10
