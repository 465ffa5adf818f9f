-- requires: first_arrival_games
-- Rest, other games within a week and rest advantage of both teams of every played game.
WITH played AS (
  SELECT game_id, season, home_team, away_team, CAST(TRY_CAST(start_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS date
  FROM first_arrival_games
  WHERE home_points IS NOT NULL AND away_points IS NOT NULL AND TRY_CAST(start_date AS TIMESTAMPTZ) IS NOT NULL
),
sides AS (
  SELECT game_id, TRUE AS is_home, home_team AS team, season, date FROM played WHERE home_team IS NOT NULL
  UNION ALL
  SELECT game_id, FALSE, away_team, season, date FROM played WHERE away_team IS NOT NULL
),
rested AS (
  SELECT s.game_id, s.is_home, s.team, s.season, s.date,
         epoch_us(s.date - max(o.date) FILTER (o.date < s.date)) / 86400000000 AS rest_days,
         count(DISTINCT o.game_id) FILTER (o.date < s.date AND o.date >= s.date - INTERVAL 168 HOUR) AS games_week_before,
         count(DISTINCT o.game_id) FILTER (o.date > s.date AND o.date <= s.date + INTERVAL 168 HOUR) AS games_week_after
  FROM sides s LEFT JOIN sides o ON o.team = s.team AND o.game_id <> s.game_id
  GROUP BY s.game_id, s.is_home, s.team, s.season, s.date
)
SELECT r.*, r.rest_days - o.rest_days AS rest_advantage
FROM rested r LEFT JOIN rested o ON o.game_id = r.game_id AND o.is_home <> r.is_home
