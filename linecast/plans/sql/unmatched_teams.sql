-- requires: regular_first, closing_line, ingest_advanced_stats, ingest_sp_ratings, ingest_fpi_ratings, ingest_returning_production
-- Sides of played games with a line whose team has no row in a feed, with the feed's nearest spelling of the name.
WITH sides AS (
  SELECT g.game_id, g.season, unnest([g.home_team, g.away_team]) AS team
  FROM regular_first g JOIN closing_line c ON c.game_id = g.game_id
  WHERE g.home_points IS NOT NULL AND g.away_points IS NOT NULL
),
feeds AS (
  SELECT 'advanced' AS feed, game_id AS key, team FROM ingest_advanced_stats
  UNION ALL SELECT 'sp', season, team FROM ingest_sp_ratings
  UNION ALL SELECT 'fpi', season, team FROM ingest_fpi_ratings
  UNION ALL SELECT 'returning', season, team FROM ingest_returning_production
),
spellings AS (
  SELECT feed, key, translate(trim(team, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name, min(team) AS spelling
  FROM feeds GROUP BY ALL
),
wanted AS (
  SELECT f.feed, s.season, s.team, CASE WHEN f.feed = 'advanced' THEN s.game_id ELSE s.season END AS key,
         translate(trim(s.team, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
  FROM sides s CROSS JOIN (SELECT unnest(['advanced', 'sp', 'fpi', 'returning']) AS feed) f
)
SELECT w.feed, w.season, w.team, count(*) AS sides, min(p.spelling) AS suggestion
FROM wanted w
LEFT JOIN spellings p ON p.feed = w.feed AND p.key = w.key AND p.name = w.name
WHERE NOT EXISTS (SELECT 1 FROM feeds f WHERE f.feed = w.feed AND f.key = w.key AND f.team = w.team)
GROUP BY w.feed, w.season, w.team
