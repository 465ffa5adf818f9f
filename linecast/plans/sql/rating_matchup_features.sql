-- requires: min_history_games, prior_season_ratings
-- Prior-season SP+ and FPI differences, blends, strength and balance features.
WITH r AS (
  SELECT p.* FROM prior_season_ratings p JOIN min_history_games m ON m.game_id = p.game_id
)
SELECT game_id,
       home_sp_rating - away_sp_rating AS sp_rating_diff,
       home_sp_offense - away_sp_offense AS sp_offense_diff,
       home_sp_defense - away_sp_defense AS sp_defense_diff,
       home_sp_special_teams - away_sp_special_teams AS sp_special_teams_diff,
       home_sp_offense - away_sp_defense AS home_off_vs_away_def_sp,
       away_sp_offense - home_sp_defense AS away_off_vs_home_def_sp,
       home_fpi - away_fpi AS fpi_diff,
       home_fpi_offense - away_fpi_offense AS fpi_offense_diff,
       home_fpi_defense - away_fpi_defense AS fpi_defense_diff,
       home_fpi_special_teams - away_fpi_special_teams AS fpi_special_teams_diff,
       home_fpi_offense - away_fpi_defense AS home_off_vs_away_def_fpi,
       away_fpi_offense - home_fpi_defense AS away_off_vs_home_def_fpi,
       CASE WHEN home_sp_offense <> 0 AND home_fpi_offense <> 0 THEN (home_sp_offense + home_fpi_offense) / 2 ELSE 0.0 END AS home_combined_offense,
       CASE WHEN away_sp_defense <> 0 AND away_fpi_defense <> 0 THEN (away_sp_defense + away_fpi_defense) / 2 ELSE 0.0 END AS away_combined_defense,
       CASE WHEN home_sp_defense <> 0 AND home_fpi_defense <> 0 THEN (home_sp_defense + home_fpi_defense) / 2 ELSE 0.0 END
         - CASE WHEN away_sp_defense <> 0 AND away_fpi_defense <> 0 THEN (away_sp_defense + away_fpi_defense) / 2 ELSE 0.0 END AS combined_defense_diff,
       home_sp_offense - away_fpi_defense AS home_sp_off_vs_away_fpi_def,
       home_fpi_offense - away_sp_defense AS home_fpi_off_vs_away_sp_def,
       home_fpi_offense + home_fpi_defense AS home_total_strength_fpi,
       away_sp_offense + away_sp_defense AS away_total_strength_sp,
       home_sp_offense - home_sp_defense AS home_balance_sp,
       home_fpi_offense - home_fpi_defense AS home_balance_fpi,
       away_fpi_offense - away_fpi_defense AS away_balance_fpi,
       (home_sp_offense - home_sp_defense) - (away_sp_offense - away_sp_defense) AS balance_sp_diff
FROM r
