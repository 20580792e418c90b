-- Hourly rollup of the minute candle table: means of open, close, vwap and change.
SELECT
    date_trunc('hour', candle_time) AS candle_time,
    date_trunc('day', candle_time) AS day_start,
    date_trunc('month', candle_time) AS month_start,
    date_trunc('year', candle_time) AS year_start,
    symbol,
    avg(open_price) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    avg(close_price) AS close_price, sum(total_volume) AS total_volume,
    CAST(sum(trade_count) AS BIGINT) AS trade_count, avg(vwap) AS vwap, max(price_range) AS price_range,
    avg(price_change_pct) AS price_change_pct, bool_or(is_high_volume) AS is_high_volume
FROM candles_1m
GROUP BY 1, 2, 3, 4, 5
ORDER BY 1
