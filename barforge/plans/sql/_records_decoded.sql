-- Shared CTE: every topic record decoded, with validity and arrival columns.
records_decoded AS (
    WITH r AS (
        SELECT key, "timestamp" AS ts, "partition" AS part, "offset" AS off, try(decode(value)) AS txt
        FROM trade_records
    ), j AS (
        SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS js FROM r
    ), v AS (
        SELECT *, coalesce(
            json_type(js, '$.trade_id') IN ('BIGINT', 'UBIGINT')
            AND json_type(js, '$.trade_time') IN ('BIGINT', 'UBIGINT')
            AND json_type(js, '$.symbol') = 'VARCHAR'
            AND json_type(js, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
            AND json_type(js, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
            AND json_type(js, '$.is_buyer_maker') IN ('BOOLEAN', 'NULL'), false) AS is_valid
        FROM j
    )
    SELECT key, ts, part, off, is_valid,
        CASE WHEN is_valid THEN CAST(json_extract(js, '$.trade_id') AS BIGINT) END AS trade_id,
        CASE WHEN is_valid THEN json_extract_string(js, '$.symbol') END AS symbol,
        CASE WHEN is_valid THEN CAST(json_extract(js, '$.price') AS DOUBLE) END AS price,
        CASE WHEN is_valid THEN CAST(json_extract(js, '$.quantity') AS DOUBLE) END AS quantity,
        CASE WHEN is_valid THEN epoch_ms(CAST(json_extract(js, '$.trade_time') AS BIGINT)) END AS trade_time,
        CASE WHEN is_valid THEN CAST(json_extract(js, '$.is_buyer_maker') AS BOOLEAN) END AS is_buyer_maker
    FROM v
)
