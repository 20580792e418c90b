-- requires: _frames_classified
-- Frames whose payload has a string s among the ten core tickers.
SELECT frame_seq, received_at, frame FROM frames_classified
WHERE pl IS NOT NULL AND json_type(pl, '$.s') = 'VARCHAR'
  AND json_extract_string(pl, '$.s') IN ('ORBXUSDT', 'VELQUSDT', 'KRNAUSDT', 'TOMZUSDT', 'PLYXUSDT',
                                         'WEFAUSDT', 'MIRQUSDT', 'DUNOUSDT', 'HALXUSDT', 'QOPAUSDT')
