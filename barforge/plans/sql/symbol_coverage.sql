-- Where each symbol occurs, exact comparison; folded match for unlabelled symbols.
WITH s AS (
    SELECT symbol FROM trades WHERE symbol IS NOT NULL
    UNION SELECT decode(key) FROM trade_records WHERE key IS NOT NULL
    UNION SELECT symbol FROM candles_1m
    UNION SELECT symbol FROM kline_pages
    UNION SELECT symbol FROM assets
)
SELECT s.symbol,
    s.symbol IN (SELECT symbol FROM trades WHERE symbol IS NOT NULL) AS in_trades,
    s.symbol IN (SELECT decode(key) FROM trade_records WHERE key IS NOT NULL) AS in_topic,
    s.symbol IN (SELECT symbol FROM candles_1m) AS in_candles,
    s.symbol IN (SELECT symbol FROM kline_pages) AS in_klines,
    s.symbol IN (SELECT symbol FROM assets) AS in_assets,
    (SELECT name FROM assets a WHERE a.symbol = s.symbol) AS name,
    CASE WHEN s.symbol NOT IN (SELECT symbol FROM assets)
         THEN (SELECT min(a.symbol) FROM assets a WHERE upper(trim(a.symbol)) = upper(trim(s.symbol))) END AS folded_match
FROM s
