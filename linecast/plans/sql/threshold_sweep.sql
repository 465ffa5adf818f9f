-- requires: expected_value
-- Backtest summary per run, season and threshold, zero-bet rows kept.
WITH t AS (SELECT unnest([0.01, 0.03, 0.05, 0.07, 0.10]::DOUBLE[]) AS threshold),
ledger AS (
  SELECT e.run_name, e.season, t.threshold, e.went_over,
         CASE WHEN e.ev_over > 10.0 * t.threshold THEN 'over'
              WHEN e.ev_under > 10.0 * t.threshold THEN 'under' END AS side
  FROM expected_value e CROSS JOIN t
),
settled AS (
  SELECT *, (side = 'over' AND went_over = 1) OR (side = 'under' AND went_over = 0) AS won,
         CASE WHEN side IS NULL THEN 0.0
              WHEN (side = 'over' AND went_over = 1) OR (side = 'under' AND went_over = 0) THEN 10.0 * (1.909::DOUBLE - 1.0)
              ELSE -10.0 END AS pay
  FROM ledger
),
counts AS (
  SELECT run_name, season, threshold,
         count(side) AS bets, count(*) FILTER (WHERE won) AS wins, sum(pay) AS profit,
         count(*) FILTER (WHERE side = 'over') AS over_bets,
         count(*) FILTER (WHERE side = 'over' AND won) AS over_wins,
         count(*) FILTER (WHERE side = 'under') AS under_bets,
         count(*) FILTER (WHERE side = 'under' AND won) AS under_wins
  FROM settled GROUP BY run_name, season, threshold
),
rated AS (
  SELECT *, CASE WHEN bets > 0 THEN wins::DOUBLE / bets END AS w FROM counts
),
bounded AS (
  SELECT *,
         CASE WHEN bets > 0 THEN greatest(0.0, w - 1.96 * sqrt(w * (1 - w) / bets)) ELSE 0.0 END AS lo,
         CASE WHEN bets > 0 THEN least(1.0, w + 1.96 * sqrt(w * (1 - w) / bets)) ELSE 0.0 END AS hi
  FROM rated
)
SELECT run_name, season, threshold, bets, wins, CAST(profit AS DOUBLE) AS profit,
       CAST(CASE WHEN bets > 0 THEN 100.0 * profit / (10.0 * bets) ELSE 0.0 END AS DOUBLE) AS roi_pct,
       CAST(CASE WHEN bets > 0 THEN 100.0 * wins / bets ELSE 0.0 END AS DOUBLE) AS win_rate_pct,
       over_bets,
       CAST(CASE WHEN over_bets > 0 THEN 100.0 * over_wins / over_bets ELSE 0.0 END AS DOUBLE) AS over_win_rate_pct,
       under_bets,
       CAST(CASE WHEN under_bets > 0 THEN 100.0 * under_wins / under_bets ELSE 0.0 END AS DOUBLE) AS under_win_rate_pct,
       CAST(100.0 * lo AS DOUBLE) AS win_lo, CAST(100.0 * hi AS DOUBLE) AS win_hi,
       CAST(100.0 * (lo * (1.909::DOUBLE - 1.0) - (1.0 - lo)) AS DOUBLE) AS roi_lo,
       CAST(100.0 * (hi * (1.909::DOUBLE - 1.0) - (1.0 - hi)) AS DOUBLE) AS roi_hi
FROM bounded
