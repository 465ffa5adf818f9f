-- requires: labelled_games, team_season_snapshot
-- Each side's ratings from its snapshot of exactly the previous season; 0.0 where missing.
SELECT l.game_id,
       coalesce(h.sp_rating, 0.0) AS home_sp_rating,
       coalesce(h.sp_ranking, 0.0) AS home_sp_ranking,
       coalesce(h.sp_offense, 0.0) AS home_sp_offense,
       coalesce(h.sp_offense_ranking, 0.0) AS home_sp_offense_ranking,
       coalesce(h.sp_defense, 0.0) AS home_sp_defense,
       coalesce(h.sp_defense_ranking, 0.0) AS home_sp_defense_ranking,
       coalesce(h.sp_special_teams, 0.0) AS home_sp_special_teams,
       coalesce(h.fpi, 0.0) AS home_fpi,
       coalesce(h.fpi_offense, 0.0) AS home_fpi_offense,
       coalesce(h.fpi_defense, 0.0) AS home_fpi_defense,
       coalesce(h.fpi_special_teams, 0.0) AS home_fpi_special_teams,
       coalesce(a.sp_rating, 0.0) AS away_sp_rating,
       coalesce(a.sp_ranking, 0.0) AS away_sp_ranking,
       coalesce(a.sp_offense, 0.0) AS away_sp_offense,
       coalesce(a.sp_offense_ranking, 0.0) AS away_sp_offense_ranking,
       coalesce(a.sp_defense, 0.0) AS away_sp_defense,
       coalesce(a.sp_defense_ranking, 0.0) AS away_sp_defense_ranking,
       coalesce(a.sp_special_teams, 0.0) AS away_sp_special_teams,
       coalesce(a.fpi, 0.0) AS away_fpi,
       coalesce(a.fpi_offense, 0.0) AS away_fpi_offense,
       coalesce(a.fpi_defense, 0.0) AS away_fpi_defense,
       coalesce(a.fpi_special_teams, 0.0) AS away_fpi_special_teams
FROM labelled_games l
LEFT JOIN team_season_snapshot h ON h.team = l.home_team AND h.season = l.season - 1
LEFT JOIN team_season_snapshot a ON a.team = l.away_team AND a.season = l.season - 1
