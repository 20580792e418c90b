-- requires: _klines
-- Scanned klines as candle rows; change rounded half to even on the exact double.
WITH s AS (
    SELECT symbol, open_time,
        arg_max(open_price, (fetched_at, page_id)) AS open_price,
        arg_max(high_price, (fetched_at, page_id)) AS high_price,
        arg_max(low_price, (fetched_at, page_id)) AS low_price,
        arg_max(close_price, (fetched_at, page_id)) AS close_price,
        arg_max(volume, (fetched_at, page_id)) AS volume,
        arg_max(trade_count, (fetched_at, page_id)) AS trade_count
    FROM klines_decoded
    WHERE epoch_ms(open_time) >= 1762732800000 AND epoch_ms(open_time) < 1763337600000
      AND symbol IS NOT NULL AND open_time IS NOT NULL AND open_price IS NOT NULL AND high_price IS NOT NULL
      AND low_price IS NOT NULL AND close_price IS NOT NULL AND volume IS NOT NULL AND trade_count IS NOT NULL
    GROUP BY symbol, open_time
), l AS (
    SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY open_time) AS prev FROM s
), x AS (
    SELECT *, ((close_price - prev) / prev) * 100 AS raw_pct FROM l
), d AS (
    -- Exact error of raw_pct * 10000 (Dekker's two-product) decides ties of the rounded product.
    SELECT *, raw_pct * 10000.0 AS y,
        ((raw_pct * 134217729.0 - (raw_pct * 134217729.0 - raw_pct)) * 10000.0 - raw_pct * 10000.0)
        + (raw_pct - (raw_pct * 134217729.0 - (raw_pct * 134217729.0 - raw_pct))) * 10000.0 AS err
    FROM x
)
SELECT open_time AS candle_time, symbol, open_price, high_price, low_price, close_price,
    volume AS total_volume, trade_count,
    (open_price + close_price + high_price + low_price) / 4 AS vwap,
    high_price - low_price AS price_range,
    CASE WHEN prev IS NULL OR prev <= 0 THEN 0.0
         WHEN y - floor(y) = 0.5 AND err > 0 THEN (floor(y) + 1) / 10000.0
         WHEN y - floor(y) = 0.5 AND err < 0 THEN floor(y) / 10000.0
         ELSE round_even(y, 0) / 10000.0 END AS price_change_pct,
    false AS is_high_volume
FROM d
