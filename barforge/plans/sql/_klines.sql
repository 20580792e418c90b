-- Shared CTEs: page kinds and decoded klines.
pages_kinded AS (
SELECT *,
    CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0 THEN 'data'
         WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN 'empty' ELSE 'error' END AS body_kind
FROM kline_pages
),
klines_decoded AS (
WITH e AS (
    SELECT page_id, symbol, fetched_at, unnest(json_extract(body, '$[*]')) AS k
    FROM pages_kinded WHERE body_kind = 'data'
)
SELECT page_id, symbol, fetched_at,
    epoch_ms(TRY_CAST(json_extract(k, '$[0]') AS BIGINT)) AS open_time,
    TRY_CAST(json_extract_string(k, '$[1]') AS DOUBLE) AS open_price,
    TRY_CAST(json_extract_string(k, '$[2]') AS DOUBLE) AS high_price,
    TRY_CAST(json_extract_string(k, '$[3]') AS DOUBLE) AS low_price,
    TRY_CAST(json_extract_string(k, '$[4]') AS DOUBLE) AS close_price,
    TRY_CAST(json_extract_string(k, '$[5]') AS DOUBLE) AS volume,
    TRY_CAST(json_extract_string(k, '$[8]') AS INTEGER) AS trade_count
FROM e WHERE json_type(k) = 'ARRAY'
)
