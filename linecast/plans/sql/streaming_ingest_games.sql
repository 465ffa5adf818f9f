-- First delivery per game id with its actual total.
SELECT game_id, season, week, season_type, start_date, home_team, away_team, home_points, away_points,
       coalesce(home_points, 0) + coalesce(away_points, 0) AS actual_total, arrival_seq
FROM games WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY arrival_seq) = 1
