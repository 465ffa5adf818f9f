-- requires: chronological_order
-- Earliest 80 percent train, the rest test.
SELECT game_id, seq,
       CASE WHEN seq < floor(0.8 * (SELECT count(*) FROM chronological_order)) THEN 'train' ELSE 'test' END AS split
FROM chronological_order
