-- requires: threshold_sweep
-- The sweep threshold with the highest ROI per run and season, ties to the smallest.
SELECT run_name, season, threshold, bets, wins, roi_pct, win_rate_pct
FROM threshold_sweep
QUALIFY row_number() OVER (PARTITION BY run_name, season ORDER BY round(roi_pct, 9) DESC, threshold) = 1
