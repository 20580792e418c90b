-- One row per stored candle and broken invariant.
SELECT candle_time, symbol, 'null_price' AS issue FROM candles_1m
    WHERE open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
UNION ALL SELECT candle_time, symbol, 'high_below_low' FROM candles_1m WHERE high_price < low_price
UNION ALL SELECT candle_time, symbol, 'open_outside_range' FROM candles_1m WHERE open_price < low_price OR open_price > high_price
UNION ALL SELECT candle_time, symbol, 'close_outside_range' FROM candles_1m WHERE close_price < low_price OR close_price > high_price
UNION ALL SELECT candle_time, symbol, 'negative_volume' FROM candles_1m WHERE total_volume < 0
UNION ALL SELECT candle_time, symbol, 'vwap_with_zero_volume' FROM candles_1m
    WHERE total_volume = 0 AND vwap IS NOT NULL AND trade_count > 0
