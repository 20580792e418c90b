-- requires: _klines
WITH RECURSIVE facts AS (
    SELECT page_id, symbol, start_ms, fetched_at,
        CASE WHEN body_kind = 'error' THEN 0 ELSE json_array_length(body) END AS klines,
        CASE WHEN body_kind = 'data' THEN TRY_CAST(json_extract(body, '$[' || (json_array_length(body) - 1) || '][0]') AS BIGINT) END AS last_open_ms,
        body_kind = 'data' AND NOT EXISTS (
            SELECT 1 FROM (SELECT unnest(json_extract(body, '$[*]')) AS e) x WHERE json_type(x.e) <> 'ARRAY'
        ) AS chains_on
    FROM pages_kinded
), answer AS (
    SELECT symbol, start_ms, arg_min(page_id, (fetched_at, page_id)) AS page_id FROM facts GROUP BY symbol, start_ms
), roots AS (
    SELECT symbol, arg_min(page_id, (start_ms, fetched_at, page_id)) AS page_id FROM facts GROUP BY symbol
), chain AS (
    SELECT f.symbol, 1 AS step, f.page_id, f.start_ms, f.klines, f.last_open_ms, f.chains_on
    FROM roots r JOIN facts f ON f.page_id = r.page_id
    UNION ALL
    SELECT f.symbol, c.step + 1, f.page_id, f.start_ms, f.klines, f.last_open_ms, f.chains_on
    FROM chain c
    JOIN answer a ON a.symbol = c.symbol AND a.start_ms = c.last_open_ms + 1
    JOIN facts f ON f.page_id = a.page_id
    WHERE c.chains_on AND c.last_open_ms + 1 > c.start_ms
)
SELECT symbol, CAST(step AS INTEGER) AS step, page_id, start_ms, CAST(klines AS INTEGER) AS klines, last_open_ms FROM chain
