-- First delivery per game id, with the number of deliveries.
SELECT game_id, season, week, season_type, start_date, neutral_site, conference_game,
       home_team, away_team, home_points, away_points, venue, venue_id, received_at, arrival_seq,
       deliveries
FROM (
  SELECT *, count(*) OVER (PARTITION BY game_id) AS deliveries
  FROM games
  WHERE game_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY arrival_seq) = 1
