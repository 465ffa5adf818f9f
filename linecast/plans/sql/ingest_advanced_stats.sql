-- Per game and team efficiency as finite doubles, first delivery per key.
WITH first AS (
  SELECT * FROM team_game_stats
  WHERE coalesce(game_id <> 0 AND team <> '', false)
  QUALIFY row_number() OVER (PARTITION BY game_id, team ORDER BY arrival_seq) = 1
)
SELECT game_id, team,
       CASE WHEN isfinite(TRY_CAST(offense.ppa AS DOUBLE)) THEN TRY_CAST(offense.ppa AS DOUBLE) END AS off_ppa,
       CASE WHEN isfinite(TRY_CAST(offense.success_rate AS DOUBLE)) THEN TRY_CAST(offense.success_rate AS DOUBLE) END AS off_success_rate,
       CASE WHEN isfinite(TRY_CAST(offense.explosiveness AS DOUBLE)) THEN TRY_CAST(offense.explosiveness AS DOUBLE) END AS off_explosiveness,
       CASE WHEN isfinite(TRY_CAST(defense.ppa AS DOUBLE)) THEN TRY_CAST(defense.ppa AS DOUBLE) END AS def_ppa,
       CASE WHEN isfinite(TRY_CAST(defense.success_rate AS DOUBLE)) THEN TRY_CAST(defense.success_rate AS DOUBLE) END AS def_success_rate,
       CASE WHEN isfinite(TRY_CAST(defense.explosiveness AS DOUBLE)) THEN TRY_CAST(defense.explosiveness AS DOUBLE) END AS def_explosiveness,
       season
FROM first
