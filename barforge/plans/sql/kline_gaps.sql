-- requires: lib:scan_kline_range AS s
WITH t AS (SELECT symbol, epoch_ms(open_time) AS t FROM s),
l AS (SELECT symbol, t, lag(t) OVER (PARTITION BY symbol ORDER BY t) AS prev FROM t),
gaps AS (
    SELECT symbol, prev + 60000 AS a, t AS b FROM l WHERE prev IS NOT NULL
    UNION ALL SELECT symbol, 1762732800000, coalesce(min(t), 1763337600000)
        FROM (SELECT DISTINCT symbol FROM kline_pages) LEFT JOIN t USING (symbol) GROUP BY symbol
    UNION ALL SELECT symbol, max(t) + 60000, 1763337600000 FROM t GROUP BY symbol
)
SELECT symbol, epoch_ms(a) AS gap_start, epoch_ms(b) AS gap_end, CAST((b - a) / 60000 AS BIGINT) AS missing_minutes
FROM gaps WHERE b > a
