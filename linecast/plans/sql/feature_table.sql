-- requires: min_history_games, labelled_games, rolling_team_form, prior_season_ratings, form_matchup_features, rating_matchup_features
-- The 76-column feature table, keyed by game id with the kick-off date.
SELECT m.game_id, m.date,
       l.ou_line, coalesce(l.spread, 0.0) AS spread, l.season,
       coalesce(h.avg_pts, 0.0) AS home_avg_pts, coalesce(h.avg_pts_allowed, 0.0) AS home_avg_pts_allowed,
       coalesce(h.avg_total, 0.0) AS home_avg_total, coalesce(h.std_total, 0.0) AS home_std_total,
       coalesce(a.avg_pts, 0.0) AS away_avg_pts, coalesce(a.avg_pts_allowed, 0.0) AS away_avg_pts_allowed,
       coalesce(a.avg_total, 0.0) AS away_avg_total, coalesce(a.std_total, 0.0) AS away_std_total,
       f.combined_avg_total,
       coalesce(h.avg_residual_total, 0.0) AS home_avg_residual_total,
       coalesce(h.over_rate_last5, 0.0) AS home_over_rate_last5,
       coalesce(a.avg_residual_total, 0.0) AS away_avg_residual_total,
       coalesce(a.over_rate_last5, 0.0) AS away_over_rate_last5,
       f.diff_avg_residual_total, f.diff_over_rate_last5,
       f.off_def_mismatch_home_off_away_def, f.off_def_mismatch_away_off_home_def,
       coalesce(h.avg_ppa_off, 0.0) AS home_avg_ppa_off, coalesce(h.avg_success_rate, 0.0) AS home_avg_success_rate,
       coalesce(h.avg_ppa_def, 0.0) AS home_avg_ppa_def,
       coalesce(a.avg_ppa_off, 0.0) AS away_avg_ppa_off, coalesce(a.avg_success_rate, 0.0) AS away_avg_success_rate,
       coalesce(a.avg_ppa_def, 0.0) AS away_avg_ppa_def,
       f.mismatch_home_off_vs_away_def_ppa, f.mismatch_away_off_vs_home_def_ppa, f.mismatch_success_rate,
       p.home_sp_rating, p.home_sp_ranking, p.home_sp_offense, p.home_sp_offense_ranking,
       p.home_sp_defense, p.home_sp_defense_ranking, p.home_sp_special_teams,
       p.away_sp_rating, p.away_sp_ranking, p.away_sp_offense, p.away_sp_offense_ranking,
       p.away_sp_defense, p.away_sp_defense_ranking, p.away_sp_special_teams,
       r.sp_rating_diff, r.sp_offense_diff, r.sp_defense_diff, r.sp_special_teams_diff,
       r.home_off_vs_away_def_sp, r.away_off_vs_home_def_sp,
       p.home_fpi, p.home_fpi_offense, p.home_fpi_defense, p.home_fpi_special_teams,
       p.away_fpi, p.away_fpi_offense, p.away_fpi_defense, p.away_fpi_special_teams,
       r.fpi_diff, r.fpi_offense_diff, r.fpi_defense_diff, r.fpi_special_teams_diff,
       r.home_off_vs_away_def_fpi, r.away_off_vs_home_def_fpi,
       r.home_combined_offense, r.away_combined_defense, r.combined_defense_diff,
       r.home_sp_off_vs_away_fpi_def, r.home_fpi_off_vs_away_sp_def,
       r.home_total_strength_fpi, r.away_total_strength_sp,
       r.home_balance_sp, r.home_balance_fpi, r.away_balance_fpi, r.balance_sp_diff,
       l.went_over, f.pace_factor
FROM min_history_games m
JOIN labelled_games l ON l.game_id = m.game_id
JOIN rolling_team_form h ON h.game_id = m.game_id AND h.is_home
JOIN rolling_team_form a ON a.game_id = m.game_id AND NOT a.is_home
JOIN prior_season_ratings p ON p.game_id = m.game_id
JOIN form_matchup_features f ON f.game_id = m.game_id
JOIN rating_matchup_features r ON r.game_id = m.game_id
