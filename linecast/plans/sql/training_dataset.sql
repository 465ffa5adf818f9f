-- requires: regular_first, closing_line, ingest_advanced_stats, ingest_sp_ratings, ingest_fpi_ratings, ingest_returning_production
-- Played regular-season games with their line, both sides' efficiency and same-season ratings.
SELECT g.game_id,
       g.home_team,
       g.away_team,
       g.home_points,
       g.away_points,
       c.closing_total AS ou_line,
       CAST(TRY_CAST(g.start_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS date,
       c.closing_spread AS spread,
       g.season,
       g.week,
       g.neutral_site,
       g.conference_game,
       hst.off_ppa AS home_ppa_offense,
       hst.off_success_rate AS home_success_rate,
       hst.off_explosiveness AS home_explosiveness,
       hst.def_ppa AS home_ppa_defense,
       hst.def_success_rate AS home_def_success_rate,
       hst.def_explosiveness AS home_def_explosiveness,
       ast.off_ppa AS away_ppa_offense,
       ast.off_success_rate AS away_success_rate,
       ast.off_explosiveness AS away_explosiveness,
       ast.def_ppa AS away_ppa_defense,
       ast.def_success_rate AS away_def_success_rate,
       ast.def_explosiveness AS away_def_explosiveness,
       hsp.rating AS home_sp_rating,
       hsp.ranking AS home_sp_ranking,
       hsp.sos AS home_sp_sos,
       hsp.sp_offense AS home_sp_offense,
       hsp.sp_offense_ranking AS home_sp_offense_ranking,
       hsp.sp_defense AS home_sp_defense,
       hsp.sp_defense_ranking AS home_sp_defense_ranking,
       hsp.sp_special_teams AS home_sp_special_teams,
       hsp.sp_special_teams_ranking AS home_sp_special_teams_ranking,
       asp.rating AS away_sp_rating,
       asp.ranking AS away_sp_ranking,
       asp.sos AS away_sp_sos,
       asp.sp_offense AS away_sp_offense,
       asp.sp_offense_ranking AS away_sp_offense_ranking,
       asp.sp_defense AS away_sp_defense,
       asp.sp_defense_ranking AS away_sp_defense_ranking,
       asp.sp_special_teams AS away_sp_special_teams,
       asp.sp_special_teams_ranking AS away_sp_special_teams_ranking,
       hfp.fpi AS home_fpi,
       hfp.resume_rank AS home_fpi_resume_rank,
       hfp.strength_of_record_rank AS home_fpi_sor_rank,
       hfp.avg_wp_rank AS home_fpi_avg_wp_rank,
       hfp.offense_efficiency AS home_fpi_offense,
       hfp.defense_efficiency AS home_fpi_defense,
       hfp.special_teams_efficiency AS home_fpi_special_teams,
       afp.fpi AS away_fpi,
       afp.resume_rank AS away_fpi_resume_rank,
       afp.strength_of_record_rank AS away_fpi_sor_rank,
       afp.avg_wp_rank AS away_fpi_avg_wp_rank,
       afp.offense_efficiency AS away_fpi_offense,
       afp.defense_efficiency AS away_fpi_defense,
       afp.special_teams_efficiency AS away_fpi_special_teams,
       hrp.total_ppa_pct AS home_returning_ppa_pct,
       hrp.passing_ppa_pct AS home_returning_passing_ppa_pct,
       hrp.receiving_ppa_pct AS home_returning_receiving_ppa_pct,
       hrp.rushing_ppa_pct AS home_returning_rushing_ppa_pct,
       hrp.usage_pct AS home_returning_usage_pct,
       hrp.passing_usage_pct AS home_returning_passing_usage_pct,
       hrp.receiving_usage_pct AS home_returning_receiving_usage_pct,
       hrp.rushing_usage_pct AS home_returning_rushing_usage_pct,
       arp.total_ppa_pct AS away_returning_ppa_pct,
       arp.passing_ppa_pct AS away_returning_passing_ppa_pct,
       arp.receiving_ppa_pct AS away_returning_receiving_ppa_pct,
       arp.rushing_ppa_pct AS away_returning_rushing_ppa_pct,
       arp.usage_pct AS away_returning_usage_pct,
       arp.passing_usage_pct AS away_returning_passing_usage_pct,
       arp.receiving_usage_pct AS away_returning_receiving_usage_pct,
       arp.rushing_usage_pct AS away_returning_rushing_usage_pct
FROM regular_first g
JOIN closing_line c ON g.game_id = c.game_id
LEFT JOIN ingest_advanced_stats hst
  ON hst.game_id = g.game_id AND hst.team = g.home_team
LEFT JOIN ingest_advanced_stats ast
  ON ast.game_id = g.game_id AND ast.team = g.away_team
LEFT JOIN ingest_sp_ratings hsp
  ON hsp.season = g.season AND hsp.team = g.home_team
LEFT JOIN ingest_sp_ratings asp
  ON asp.season = g.season AND asp.team = g.away_team
LEFT JOIN ingest_fpi_ratings hfp
  ON hfp.season = g.season AND hfp.team = g.home_team
LEFT JOIN ingest_fpi_ratings afp
  ON afp.season = g.season AND afp.team = g.away_team
LEFT JOIN ingest_returning_production hrp
  ON hrp.season = g.season AND hrp.team = g.home_team
LEFT JOIN ingest_returning_production arp
  ON arp.season = g.season AND arp.team = g.away_team
WHERE g.home_points IS NOT NULL AND g.away_points IS NOT NULL
