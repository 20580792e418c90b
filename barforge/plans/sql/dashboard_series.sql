-- Hour, day, month and year series from the hourly rollup, labelled.
WITH h AS (
    SELECT date_trunc('hour', candle_time) AS candle_time, symbol,
        avg(open_price) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
        avg(close_price) AS close_price, sum(total_volume) AS total_volume, sum(trade_count) AS trade_count,
        avg(vwap) AS vwap, max(price_range) AS price_range, avg(price_change_pct) AS price_change_pct,
        bool_or(is_high_volume) AS is_high_volume
    FROM candles_1m GROUP BY 1, 2
), g AS (
    SELECT 'hour' AS grain, candle_time AS period_start, * EXCLUDE (candle_time) FROM h
    UNION ALL SELECT 'day', date_trunc('day', candle_time), * EXCLUDE (candle_time) FROM h
    UNION ALL SELECT 'month', date_trunc('month', candle_time), * EXCLUDE (candle_time) FROM h
    UNION ALL SELECT 'year', date_trunc('year', candle_time), * EXCLUDE (candle_time) FROM h
), r AS (
    SELECT grain, period_start, symbol,
        avg(open_price) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
        avg(close_price) AS close_price, sum(total_volume) AS total_volume,
        CAST(sum(trade_count) AS BIGINT) AS trade_count, avg(vwap) AS vwap, max(price_range) AS price_range,
        avg(price_change_pct) AS price_change_pct, bool_or(is_high_volume) AS is_high_volume
    FROM g GROUP BY 1, 2, 3
)
SELECT r.grain, r.period_start, r.symbol, a.name, a.icon_url,
    r.open_price, r.high_price, r.low_price, r.close_price, r.total_volume, r.trade_count, r.vwap,
    r.price_range, r.price_change_pct, r.is_high_volume
FROM r LEFT JOIN assets a ON a.symbol = r.symbol
