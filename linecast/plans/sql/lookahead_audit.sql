-- requires: quotes, regular_first, team_game_rows, min_history_games
-- Modelled games with the source rows of their inputs that were received at or after kick-off.
WITH line_rows AS (
  SELECT q.game_id, l.received_at
  FROM quotes q JOIN (SELECT DISTINCT arrival_seq, received_at FROM game_lines) l USING (arrival_seq)
  WHERE q.game_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY q.game_id
    ORDER BY coalesce(list_position(['William Hill (New Jersey)', 'DraftKings', 'ESPN Bet', 'Bovada',
                                     'Caesars Sportsbook (Colorado)'], q.provider), 6), arrival_seq, q.qpos) = 1
),
stats_rows AS (
  SELECT game_id, team, received_at FROM team_game_stats WHERE coalesce(game_id <> 0 AND team <> '', false)
  QUALIFY row_number() OVER (PARTITION BY game_id, team ORDER BY arrival_seq) = 1
),
sources AS (
  SELECT t.game_id, t.team, t.is_home, t.date, CAST(greatest(g.received_at, l.received_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS result_at,
         CAST(s.received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS stats_at
  FROM team_game_rows t JOIN regular_first g USING (game_id) JOIN line_rows l USING (game_id)
  LEFT JOIN stats_rows s ON s.game_id = t.game_id AND s.team = t.team
),
history AS (
  SELECT q.game_id, q.date, h.result_at, h.stats_at
  FROM sources q JOIN sources h ON h.team = q.team AND h.date < q.date
  QUALIFY row_number() OVER (PARTITION BY q.game_id, q.is_home ORDER BY h.date DESC, h.game_id DESC) <= 5
),
per_game AS (
  SELECT game_id, count(*) FILTER (result_at >= date) AS late_results, count(*) FILTER (stats_at >= date) AS late_stats,
         max(greatest(result_at, stats_at)) AS complete_at
  FROM history GROUP BY game_id
),
own AS (SELECT game_id, CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS line_at FROM line_rows)
SELECT m.game_id, m.season, m.date, o.line_at >= m.date AS late_line, p.late_results, p.late_stats, greatest(o.line_at, p.complete_at) AS complete_at
FROM min_history_games m JOIN own o USING (game_id) JOIN per_game p USING (game_id)
