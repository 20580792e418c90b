-- requires: _records_decoded
WITH u AS (
    SELECT trade_id, symbol, 1 AS stored, 0 AS topic FROM trades WHERE symbol IS NOT NULL
    UNION ALL
    SELECT trade_id, symbol, 0, 1 FROM records_decoded WHERE is_valid
), g AS (
    SELECT trade_id, list_sort(list(DISTINCT symbol)) AS symbols, count(DISTINCT symbol) AS n,
        max(CASE WHEN stored = 1 THEN symbol END) AS stored_symbol, CAST(sum(topic) AS BIGINT) AS topic_records
    FROM u GROUP BY trade_id
)
SELECT trade_id, symbols, stored_symbol, topic_records FROM g WHERE n >= 2
