-- requires: threshold_sweep
-- Backtest summary per run and season at threshold 0.01.
SELECT run_name, season, bets, wins, profit, roi_pct, win_rate_pct, over_bets, over_win_rate_pct,
       under_bets, under_win_rate_pct, win_lo, win_hi, roi_lo, roi_hi
FROM threshold_sweep WHERE threshold = 0.01::DOUBLE
