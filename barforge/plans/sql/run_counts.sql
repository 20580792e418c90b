-- Counts of a refresh cycle at 2025-11-17 00:00 UTC (cutoff 2025-11-10 00:00 UTC).
WITH surviving AS (
    SELECT * FROM trades WHERE trade_time IS NULL OR trade_time >= TIMESTAMPTZ '2025-11-10 00:00:00+00'
), built AS (
    SELECT DISTINCT date_trunc('minute', trade_time) AS candle_time, symbol FROM surviving
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL
), kept AS (
    SELECT candle_time, symbol FROM candles_1m WHERE candle_time >= TIMESTAMPTZ '2025-11-10 00:00:00+00'
)
SELECT 'trades_expired' AS step, (SELECT count(*) FROM trades WHERE trade_time < TIMESTAMPTZ '2025-11-10 00:00:00+00') AS row_count
UNION ALL SELECT 'candles_expired', (SELECT count(*) FROM candles_1m WHERE candle_time < TIMESTAMPTZ '2025-11-10 00:00:00+00')
UNION ALL SELECT 'candles_upserted', (SELECT count(*) FROM built)
UNION ALL SELECT 'candles_inserted', (SELECT count(*) FROM built b WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.candle_time = b.candle_time AND k.symbol = b.symbol))
UNION ALL SELECT 'candles_updated', (SELECT count(*) FROM built b WHERE EXISTS (SELECT 1 FROM kept k WHERE k.candle_time = b.candle_time AND k.symbol = b.symbol))
