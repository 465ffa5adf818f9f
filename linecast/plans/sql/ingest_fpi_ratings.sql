-- FPI ratings per year and team, first delivery per key.
WITH first AS (
  SELECT * FROM fpi_ratings
  WHERE coalesce(year <> 0 AND team <> '', false)
  QUALIFY row_number() OVER (PARTITION BY year, team ORDER BY arrival_seq) = 1
)
SELECT year, team, conference,
       CASE WHEN isnan(fpi) THEN NULL ELSE fpi END AS fpi,
       resume_ranks.rank AS resume_rank,
       resume_ranks.strength_of_record_rank AS strength_of_record_rank,
       resume_ranks.avg_wp_rank AS avg_wp_rank,
       CASE WHEN isnan(efficiencies.offense) THEN NULL ELSE efficiencies.offense END AS offense_efficiency,
       CASE WHEN isnan(efficiencies.defense) THEN NULL ELSE efficiencies.defense END AS defense_efficiency,
       CASE WHEN isnan(efficiencies.special_teams) THEN NULL ELSE efficiencies.special_teams END AS special_teams_efficiency,
       year AS season
FROM first
