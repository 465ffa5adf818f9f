-- requires: regular_first, closing_line
-- Played regular-season games with a line and no push, labelled when the total went over.
SELECT g.game_id, g.season,
       CAST(TRY_CAST(g.start_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS date,
       g.home_team, g.away_team, g.home_points, g.away_points,
       c.closing_total AS ou_line, c.closing_spread AS spread,
       g.home_points + g.away_points AS total_points,
       CAST(g.home_points + g.away_points > c.closing_total AS INTEGER) AS went_over
FROM regular_first g
JOIN closing_line c ON g.game_id = c.game_id
WHERE g.home_points IS NOT NULL AND g.away_points IS NOT NULL
  AND g.home_points + g.away_points <> c.closing_total
