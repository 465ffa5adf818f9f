-- requires: regular_first, closing_line, labelled_games
-- Upcoming games: first-arriving regular-season games with a closing line, a readable kick-off and a
-- missing score, whose teams both have at least two labelled games strictly before that kick-off.
WITH up AS (
  SELECT g.game_id, g.season,
         CAST(TRY_CAST(g.start_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS date,
         g.home_team, g.away_team, c.closing_total AS ou_line
  FROM regular_first g
  JOIN closing_line c ON g.game_id = c.game_id
  WHERE g.home_points IS NULL OR g.away_points IS NULL
),
sides AS (
  SELECT home_team AS team, date FROM labelled_games WHERE date IS NOT NULL AND home_team IS NOT NULL
  UNION ALL
  SELECT away_team AS team, date FROM labelled_games WHERE date IS NOT NULL AND away_team IS NOT NULL
)
SELECT up.game_id, up.season, up.ou_line
FROM up
WHERE up.date IS NOT NULL
  AND (SELECT count(*) FROM sides s WHERE s.team = up.home_team AND s.date < up.date) >= 2
  AND (SELECT count(*) FROM sides s WHERE s.team = up.away_team AND s.date < up.date) >= 2
