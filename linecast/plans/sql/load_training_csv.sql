-- requires: regular_first, closing_line
-- Base columns of the training dataset: played regular-season games with a line.
SELECT g.game_id, g.home_team, g.away_team, g.home_points, g.away_points, c.closing_total AS ou_line,
       CAST(TRY_CAST(g.start_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS date,
       c.closing_spread AS spread, g.season, g.week, g.neutral_site, g.conference_game
FROM regular_first g JOIN closing_line c ON g.game_id = c.game_id
WHERE g.home_points IS NOT NULL AND g.away_points IS NOT NULL
