-- requires: chronological_order, chronological_holdout
-- Training rows of the three latest training seasons; the last fifth validates above 1,000 rows.
WITH train AS (
  SELECT o.game_id, o.season, o.seq FROM chronological_order o
  JOIN chronological_holdout h ON h.game_id = o.game_id WHERE h.split = 'train'
),
latest AS (SELECT DISTINCT season FROM train WHERE season IS NOT NULL ORDER BY season DESC LIMIT 3),
w AS (
  SELECT t.*, row_number() OVER (ORDER BY t.seq) - 1 AS r, count(*) OVER () AS m
  FROM train t WHERE t.season IN (SELECT season FROM latest)
)
SELECT game_id, season, seq,
       CASE WHEN m <= 1000 THEN 'both' WHEN r < m - floor(0.2 * m) THEN 'fit' ELSE 'validate' END AS role
FROM w
