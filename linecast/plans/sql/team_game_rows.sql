-- requires: labelled_games, ingest_advanced_stats
-- Each labelled game from both sides, with the side's own efficiency (0.0 when missing).
WITH sides AS (
  SELECT game_id, home_team AS team, away_team AS opponent, true AS is_home, season, date,
         home_points AS points_for, away_points AS points_against, total_points AS total, ou_line
  FROM labelled_games
  UNION ALL
  SELECT game_id, away_team AS team, home_team AS opponent, false AS is_home, season, date,
         away_points AS points_for, home_points AS points_against, total_points AS total, ou_line
  FROM labelled_games
)
SELECT s.game_id, s.team, s.opponent, s.is_home, s.season, s.date, s.points_for, s.points_against,
       s.total, s.ou_line,
       coalesce(a.off_ppa, 0.0) AS off_ppa,
       coalesce(a.off_success_rate, 0.0) AS success_rate,
       coalesce(a.def_ppa, 0.0) AS def_ppa
FROM sides s
LEFT JOIN ingest_advanced_stats a ON a.game_id = s.game_id AND a.team = s.team
