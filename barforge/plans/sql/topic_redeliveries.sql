-- requires: _records_decoded
WITH d AS (SELECT decode(key) AS ksym, * FROM records_decoded),
variants AS (
    SELECT ksym, trade_id, count(*) AS n,
        count(DISTINCT (symbol, price, quantity, trade_time, is_buyer_maker)) AS variants
    FROM d WHERE is_valid GROUP BY ksym, trade_id
), per_key AS (
    SELECT ksym, count(*) AS records, count(*) FILTER (WHERE NOT is_valid) AS invalid FROM d GROUP BY ksym
), valid_stats AS (
    SELECT ksym, count(*) AS distinct_trades, sum(n) - count(*) AS repeated,
        count(*) FILTER (WHERE variants > 1) AS conflicting
    FROM variants GROUP BY ksym
)
SELECT p.ksym AS symbol, p.records, p.invalid, coalesce(v.distinct_trades, 0) AS distinct_trades,
    CAST(coalesce(v.repeated, 0) AS BIGINT) AS repeated, coalesce(v.conflicting, 0) AS conflicting
FROM per_key p LEFT JOIN valid_stats v ON p.ksym IS NOT DISTINCT FROM v.ksym
