-- requires: chronological_holdout
-- Three expanding folds over the training rows.
WITH train AS (SELECT game_id, seq AS r, count(*) OVER () AS n FROM chronological_holdout WHERE split = 'train'),
f AS (SELECT k FROM range(3) t(k)),
b AS (
  SELECT train.*, f.k, n - (3 - f.k) * (n // 4) AS start, n - (3 - f.k) * (n // 4) + (n // 4) AS stop
  FROM train CROSS JOIN f
)
SELECT CAST(k AS INTEGER) AS fold, game_id, CASE WHEN r < start THEN 'train' ELSE 'test' END AS role
FROM b WHERE r < stop
