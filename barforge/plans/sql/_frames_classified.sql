-- Shared CTE: landed frames with payload, reject reason and wire-trade columns.
frames_classified AS (
WITH f AS (
    SELECT frame_seq, received_at, frame,
        CASE WHEN json_valid(frame) AND json_type(frame) = 'OBJECT' THEN frame END AS obj
    FROM trade_frames
), p AS (
    SELECT *, CASE WHEN obj IS NOT NULL AND json_type(obj, '$.data') = 'OBJECT' THEN json_extract(obj, '$.data')::VARCHAR
                   ELSE obj END AS pl
    FROM f
)
SELECT frame_seq, received_at, frame, pl,
    CASE
        WHEN obj IS NULL THEN 'not_json'
        WHEN json_type(pl, '$.result') IS NOT NULL THEN 'control'
        WHEN coalesce(json_type(pl, '$.t'), 'NULL') = 'NULL' OR coalesce(json_type(pl, '$.s'), 'NULL') = 'NULL'
          OR coalesce(json_type(pl, '$.p'), 'NULL') = 'NULL' OR coalesce(json_type(pl, '$.q'), 'NULL') = 'NULL'
          OR coalesce(json_type(pl, '$.T'), 'NULL') = 'NULL' OR coalesce(json_type(pl, '$.m'), 'NULL') = 'NULL'
          THEN 'missing_field'
        WHEN json_type(pl, '$.t') NOT IN ('BIGINT', 'UBIGINT') OR json_type(pl, '$.T') NOT IN ('BIGINT', 'UBIGINT')
          OR json_type(pl, '$.s') <> 'VARCHAR' OR json_type(pl, '$.p') <> 'VARCHAR' OR json_type(pl, '$.q') <> 'VARCHAR'
          OR json_type(pl, '$.m') <> 'BOOLEAN'
          OR NOT regexp_full_match(json_extract_string(pl, '$.p'), '-?[0-9]+(\.[0-9]+)?')
          OR NOT regexp_full_match(json_extract_string(pl, '$.q'), '-?[0-9]+(\.[0-9]+)?')
          THEN 'bad_value'
    END AS reason
FROM p
)
