-- SP+ ratings per year and team, first delivery per key.
WITH first AS (
  SELECT * FROM sp_ratings
  WHERE coalesce(year <> 0 AND team <> '', false)
  QUALIFY row_number() OVER (PARTITION BY year, team ORDER BY arrival_seq) = 1
)
SELECT year, team, conference,
       CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
       ranking,
       CASE WHEN isnan(second_order_wins) THEN NULL ELSE second_order_wins END AS second_order_wins,
       CASE WHEN isnan(sos) THEN NULL ELSE sos END AS sos,
       CASE WHEN isnan(offense.rating) THEN NULL ELSE offense.rating END AS sp_offense,
       offense.ranking AS sp_offense_ranking,
       CASE WHEN isnan(defense.rating) THEN NULL ELSE defense.rating END AS sp_defense,
       defense.ranking AS sp_defense_ranking,
       CASE WHEN isnan(special_teams.rating) THEN NULL ELSE special_teams.rating END AS sp_special_teams,
       special_teams.ranking AS sp_special_teams_ranking,
       year AS season
FROM first
