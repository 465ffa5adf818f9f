-- requires: min_history_games
-- Season folds with at least 25 earlier training rows.
WITH s AS (SELECT season, count(*) AS test_rows FROM min_history_games WHERE season IS NOT NULL GROUP BY season),
t AS (
  SELECT season AS test_season,
         CAST(coalesce(sum(test_rows) OVER (ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS train_rows,
         row_number() OVER (ORDER BY season) AS k, test_rows
  FROM s
)
SELECT test_season, train_rows, test_rows FROM t WHERE k > 1 AND train_rows >= 25
