-- requires: quotes
-- Every delivered result against the quotes of its game received in the week up to it.
WITH results AS (
  SELECT DISTINCT arrival_seq, game_id, season, received_at, home_points + away_points AS total
  FROM games WHERE season_type = 'regular' AND home_points IS NOT NULL AND away_points IS NOT NULL
),
received AS (
  SELECT q.*, l.received_at, coalesce(list_position(['William Hill (New Jersey)', 'DraftKings', 'ESPN Bet', 'Bovada',
                                                     'Caesars Sportsbook (Colorado)'], q.provider), 6) AS provider_rank
  FROM quotes q JOIN (SELECT DISTINCT arrival_seq, received_at FROM game_lines) l USING (arrival_seq)
),
in_time AS (
  SELECT r.arrival_seq, count(*) AS quotes,
         min({'rank': q.provider_rank, 'seq': q.arrival_seq, 'pos': q.qpos, 'ou_line': q.over_under, 'provider': q.provider}) AS best
  FROM results r JOIN received q ON q.game_id = r.game_id AND q.received_at BETWEEN r.received_at - INTERVAL 7 DAY AND r.received_at
  GROUP BY r.arrival_seq
)
SELECT r.arrival_seq, r.game_id, r.season, coalesce(i.quotes, 0) AS quotes, i.best.ou_line AS ou_line, i.best.provider AS provider,
       CASE WHEN r.total > i.best.ou_line THEN 1 WHEN r.total < i.best.ou_line THEN 0 END AS over_result
FROM results r LEFT JOIN in_time i USING (arrival_seq)
