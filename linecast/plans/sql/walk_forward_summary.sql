-- requires: threshold_sweep
-- Bets, wins, profit and ROI pooled over seasons per run and threshold.
SELECT run_name, threshold, CAST(sum(bets) AS BIGINT) AS bets, CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(profit) AS DOUBLE) AS profit,
       CAST(CASE WHEN sum(bets) > 0 THEN 100.0 * sum(profit) / (10.0 * sum(bets)) ELSE 0.0 END AS DOUBLE) AS roi_pct,
       CAST(CASE WHEN sum(bets) > 0 THEN 100.0 * sum(wins) / sum(bets) ELSE 0.0 END AS DOUBLE) AS win_rate_pct
FROM threshold_sweep
GROUP BY run_name, threshold
