-- requires: regular_first, closing_line
-- Regular-season games with their closing line and over/under outcome.
SELECT g.game_id, g.season, g.week, g.start_date, g.neutral_site, g.conference_game,
       g.home_team, g.away_team, g.home_points, g.away_points,
       coalesce(g.home_points, 0) + coalesce(g.away_points, 0) AS actual_total,
       g.venue_id, c.closing_total, c.closing_spread, c.provider,
       (coalesce(g.home_points, 0) + coalesce(g.away_points, 0)) - c.closing_total AS actual_total_minus_total,
       (coalesce(g.home_points, 0) + coalesce(g.away_points, 0)) = c.closing_total AS push,
       CAST(CASE WHEN (coalesce(g.home_points, 0) + coalesce(g.away_points, 0)) > c.closing_total THEN 1
                 WHEN (coalesce(g.home_points, 0) + coalesce(g.away_points, 0)) < c.closing_total THEN 0 END AS INTEGER) AS over_result
FROM regular_first g
JOIN closing_line c ON g.game_id = c.game_id
