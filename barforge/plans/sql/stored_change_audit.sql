-- Stored candles whose change disagrees with the previous stored close.
WITH s AS (
    SELECT candle_time, symbol, close_price, price_change_pct,
           lag(close_price) OVER (PARTITION BY symbol ORDER BY candle_time) AS prev
    FROM candles_1m
), e AS (
    SELECT candle_time, symbol, price_change_pct AS stored_pct,
           CASE WHEN prev IS NULL OR prev <= 0 THEN 0.0
                WHEN close_price IS NULL THEN NULL
                ELSE round(printf('%.14e', ((close_price - prev) / prev) * 100)::DECIMAL(38, 18), 4)::DOUBLE END AS expected_pct,
           prev AS prev_close
    FROM s
)
SELECT * FROM e
WHERE abs(stored_pct - expected_pct) > 0.00005 OR ((stored_pct IS NULL) <> (expected_pct IS NULL))
