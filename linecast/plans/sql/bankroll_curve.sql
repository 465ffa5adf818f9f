-- requires: labelled_games, expected_value
-- Running profit per run, threshold and day, and its distance from the highest end of a day so far (at least 0).
WITH bets AS (
  SELECT e.run_name, t.threshold, CAST(g.date AS DATE) AS day,
         CASE WHEN (e.ev_over > 10.0 * t.threshold) = (e.went_over = 1) THEN 10.0 * (1.909::DOUBLE - 1.0) ELSE -10.0 END AS pay
  FROM expected_value e
  JOIN labelled_games g ON g.game_id = e.game_id
  CROSS JOIN (SELECT unnest([0.01, 0.03, 0.05, 0.07, 0.10]::DOUBLE[]) AS threshold) t
  WHERE e.ev_over > 10.0 * t.threshold OR e.ev_under > 10.0 * t.threshold
),
days AS (
  SELECT run_name, threshold, day, count(*) AS bets, CAST(sum(pay) AS DOUBLE) AS profit FROM bets GROUP BY ALL
),
balances AS (
  SELECT *, sum(profit) OVER (PARTITION BY run_name, threshold ORDER BY day NULLS LAST ROWS UNBOUNDED PRECEDING) AS balance
  FROM days
)
SELECT *, greatest(0.0, max(balance) OVER (PARTITION BY run_name, threshold ORDER BY day NULLS LAST ROWS UNBOUNDED PRECEDING))
          - balance AS drawdown
FROM balances
