-- Per symbol: stored candles, mean minute volume, threshold (2 x mean) and candles above it.
WITH m AS (SELECT symbol, count(*) AS candles, avg(total_volume) AS mean_volume FROM candles_1m GROUP BY symbol)
SELECT m.symbol, m.candles, m.mean_volume, m.mean_volume * 2 AS threshold,
       (SELECT count(*) FROM candles_1m c WHERE c.symbol = m.symbol AND c.total_volume > m.mean_volume * 2) AS flagged
FROM m
