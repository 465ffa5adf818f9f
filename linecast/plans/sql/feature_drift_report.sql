-- requires: feature_table, walk_forward_folds
-- Means and largest distance of cumulative shares between each test season and all earlier seasons, per model input.
WITH cells AS (
  SELECT season, feature, value
  FROM (SELECT season, CAST(COLUMNS(* EXCLUDE (game_id, date, season, went_over)) AS DOUBLE) FROM feature_table)
  UNPIVOT (value FOR feature IN (* EXCLUDE (season)))
),
counted AS (
  SELECT f.test_season, c.feature, round(c.value, 6) AS v, any_value(f.train_rows) AS train_rows, any_value(f.test_rows) AS test_rows,
         count(*) FILTER (c.season < f.test_season) AS train, count(*) FILTER (c.season = f.test_season) AS test,
         sum(c.value) FILTER (c.season < f.test_season) AS train_sum, sum(c.value) FILTER (c.season = f.test_season) AS test_sum
  FROM walk_forward_folds f JOIN cells c ON c.season <= f.test_season
  GROUP BY f.test_season, c.feature, round(c.value, 6)
),
shares AS (
  SELECT *, sum(train) OVER w / train_rows AS train_share, sum(test) OVER w / test_rows AS test_share
  FROM counted WINDOW w AS (PARTITION BY test_season, feature ORDER BY v)
)
SELECT test_season, feature, sum(train_sum) / any_value(train_rows) AS train_mean, sum(test_sum) / any_value(test_rows) AS test_mean,
       max(abs(train_share - test_share)) AS ks
FROM shares GROUP BY test_season, feature
