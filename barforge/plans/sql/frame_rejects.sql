-- requires: _frames_classified
-- Frames that are not valid trades, with the reason.
SELECT frame_seq, received_at, frame, reason FROM frames_classified WHERE reason IS NOT NULL
