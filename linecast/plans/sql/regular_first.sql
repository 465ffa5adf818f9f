-- First-arriving regular-season game row per game id.
SELECT *
FROM games
WHERE season_type = 'regular' AND game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY arrival_seq) = 1
