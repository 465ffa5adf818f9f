-- requires: min_history_games, rolling_team_form, labelled_games
-- Matchup features from both sides' recent form (NULL taken as 0).
WITH g AS (
  SELECT m.game_id, l.ou_line,
         coalesce(h.avg_total, 0) AS h_avg_total, coalesce(a.avg_total, 0) AS a_avg_total,
         coalesce(h.avg_residual_total, 0) AS h_res, coalesce(a.avg_residual_total, 0) AS a_res,
         coalesce(h.over_rate_last5, 0) AS h_over, coalesce(a.over_rate_last5, 0) AS a_over,
         coalesce(h.avg_success_rate, 0) AS h_sr, coalesce(a.avg_success_rate, 0) AS a_sr,
         coalesce(h.avg_pts, 0) AS h_pts, coalesce(a.avg_pts, 0) AS a_pts,
         coalesce(h.avg_pts_allowed, 0) AS h_allowed, coalesce(a.avg_pts_allowed, 0) AS a_allowed,
         coalesce(h.avg_ppa_off, 0) AS h_off, coalesce(a.avg_ppa_off, 0) AS a_off,
         coalesce(h.avg_ppa_def, 0) AS h_def, coalesce(a.avg_ppa_def, 0) AS a_def
  FROM min_history_games m
  JOIN labelled_games l ON l.game_id = m.game_id
  JOIN rolling_team_form h ON h.game_id = m.game_id AND h.is_home
  JOIN rolling_team_form a ON a.game_id = m.game_id AND NOT a.is_home
)
SELECT game_id,
       (h_avg_total + a_avg_total) / 2 AS combined_avg_total,
       h_res - a_res AS diff_avg_residual_total,
       h_over - a_over AS diff_over_rate_last5,
       h_sr - a_sr AS mismatch_success_rate,
       h_pts - a_allowed AS off_def_mismatch_home_off_away_def,
       a_pts - h_allowed AS off_def_mismatch_away_off_home_def,
       h_off - a_def AS mismatch_home_off_vs_away_def_ppa,
       a_off - h_def AS mismatch_away_off_vs_home_def_ppa,
       (h_avg_total + a_avg_total) / 2 - ou_line AS pace_factor
FROM g
