-- requires: _klines
-- Complete klines in [2025-11-10, 2025-11-17), latest fetch per symbol and minute.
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
