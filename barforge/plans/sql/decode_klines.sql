-- requires: _klines
-- Every kline element of every data page.
SELECT page_id, symbol, open_time, open_price, high_price, low_price, close_price, volume, trade_count
FROM klines_decoded
