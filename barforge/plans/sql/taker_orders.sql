WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_id)
           - row_number() OVER (PARTITION BY symbol, trade_time, is_buyer_maker ORDER BY trade_id) AS run
    FROM trades
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND trade_time IS NOT NULL AND is_buyer_maker IS NOT NULL
)
SELECT symbol, min(trade_id) AS first_trade_id, max(trade_id) AS last_trade_id, trade_time AS order_time,
       CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END AS side, count(*) AS fills,
       sum(quantity) AS quantity, sum(price * quantity) AS value, sum(price * quantity) / nullif(sum(quantity), 0) AS avg_price,
       (arg_max(price, trade_id) - arg_min(price, trade_id)) / nullif(arg_min(price, trade_id), 0) * 100 AS slippage_pct
FROM numbered
GROUP BY symbol, trade_time, is_buyer_maker, run
