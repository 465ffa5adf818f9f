-- requires: closing_line, totals_dataset
-- Games whose totals row changes if the latest delivery counts instead of the first.
WITH last_rows AS (
  SELECT * FROM games WHERE season_type = 'regular' AND game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY arrival_seq DESC) = 1
),
latest AS (
  SELECT g.*, coalesce(home_points, 0) + coalesce(away_points, 0) AS actual_total, c.closing_total, c.closing_spread, c.provider
  FROM last_rows g JOIN closing_line c USING (game_id)
),
compared AS (
  SELECT f.game_id, f.season, list_sort(list_filter([
           CASE WHEN f.season IS DISTINCT FROM l.season THEN 'season' END,
           CASE WHEN f.week IS DISTINCT FROM l.week THEN 'week' END,
           CASE WHEN f.start_date IS DISTINCT FROM l.start_date THEN 'start_date' END,
           CASE WHEN f.neutral_site IS DISTINCT FROM l.neutral_site THEN 'neutral_site' END,
           CASE WHEN f.conference_game IS DISTINCT FROM l.conference_game THEN 'conference_game' END,
           CASE WHEN f.home_team IS DISTINCT FROM l.home_team THEN 'home_team' END,
           CASE WHEN f.away_team IS DISTINCT FROM l.away_team THEN 'away_team' END,
           CASE WHEN f.home_points IS DISTINCT FROM l.home_points THEN 'home_points' END,
           CASE WHEN f.away_points IS DISTINCT FROM l.away_points THEN 'away_points' END,
           CASE WHEN f.actual_total IS DISTINCT FROM l.actual_total THEN 'actual_total' END,
           CASE WHEN f.venue_id IS DISTINCT FROM l.venue_id THEN 'venue_id' END,
           CASE WHEN f.actual_total_minus_total IS DISTINCT FROM l.actual_total - l.closing_total THEN 'actual_total_minus_total' END,
           CASE WHEN f.push IS DISTINCT FROM (l.actual_total = l.closing_total) THEN 'push' END,
           CASE WHEN f.over_result IS DISTINCT FROM CASE WHEN l.actual_total > l.closing_total THEN 1 WHEN l.actual_total < l.closing_total THEN 0 END THEN 'over_result' END
         ], lambda c: c IS NOT NULL)) AS changed_columns,
         f.actual_total AS first_total, l.actual_total AS latest_total,
         CASE WHEN f.home_points + f.away_points IS NOT NULL THEN f.over_result END AS first_label,
         CASE WHEN l.home_points + l.away_points > l.closing_total THEN 1 WHEN l.home_points + l.away_points < l.closing_total THEN 0 END AS latest_label
  FROM totals_dataset f JOIN latest l USING (game_id)
)
SELECT * FROM compared WHERE len(changed_columns) > 0
