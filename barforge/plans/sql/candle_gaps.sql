-- Missing minutes between consecutive stored candles of a symbol.
WITH s AS (
    SELECT symbol, candle_time, lag(candle_time) OVER (PARTITION BY symbol ORDER BY candle_time) AS prev
    FROM candles_1m
)
SELECT symbol, prev + INTERVAL 1 MINUTE AS gap_start, candle_time AS gap_end,
       CAST(floor((epoch_us(candle_time) - epoch_us(prev + INTERVAL 1 MINUTE)) / 60000000) AS BIGINT) AS missing_minutes
FROM s
WHERE prev IS NOT NULL AND epoch_us(candle_time) - epoch_us(prev) > 60000000
