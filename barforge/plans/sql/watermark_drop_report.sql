-- requires: _records_decoded
WITH v AS (
    SELECT symbol, epoch_ms(trade_time) AS t,
        max(epoch_ms(trade_time)) OVER (ORDER BY ts, part, off ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM records_decoded WHERE is_valid
)
SELECT symbol, count(*) AS records, count(*) FILTER (WHERE t < high - 120000) AS late_records,
    CAST(greatest(coalesce(max(high - t), 0), 0) AS BIGINT) AS max_behind_ms
FROM v GROUP BY symbol
