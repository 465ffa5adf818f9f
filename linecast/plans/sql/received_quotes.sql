-- requires: quotes
-- Quotes with the time at which their delivery was received.
SELECT q.*, CAST(l.received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at
FROM quotes q JOIN (SELECT DISTINCT arrival_seq, received_at FROM game_lines) l USING (arrival_seq)
