-- requires: _klines
-- Per requested symbol: pages by kind and kline accounting.
WITH p AS (
    SELECT symbol, count(*) AS pages,
        count(*) FILTER (WHERE body_kind = 'data') AS data_pages,
        count(*) FILTER (WHERE body_kind = 'empty') AS empty_pages,
        count(*) FILTER (WHERE body_kind = 'error') AS error_pages
    FROM pages_kinded GROUP BY symbol
), k AS (
    SELECT symbol, count(*) AS klines, count(DISTINCT open_time) AS distinct_minutes,
        count(*) FILTER (WHERE open_time IS NULL OR open_price IS NULL OR high_price IS NULL OR low_price IS NULL
                         OR close_price IS NULL OR volume IS NULL OR trade_count IS NULL) AS bad_klines,
        min(open_time) AS first_open, max(open_time) AS last_open
    FROM klines_decoded GROUP BY symbol
)
SELECT p.symbol, p.pages, p.data_pages, p.empty_pages, p.error_pages,
    coalesce(k.klines, 0) AS klines, coalesce(k.distinct_minutes, 0) AS distinct_minutes,
    coalesce(k.klines, 0) - coalesce(k.distinct_minutes, 0) AS repeated_klines,
    coalesce(k.bad_klines, 0) AS bad_klines, k.first_open, k.last_open
FROM p LEFT JOIN k ON p.symbol = k.symbol
