-- The forward frames that reach the limit.
SELECT * RENAME (frame_end AS detection_time) FROM ($forward_frames) WHERE frame_events >= 20
