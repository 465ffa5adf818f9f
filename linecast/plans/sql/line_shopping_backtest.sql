-- requires: labelled_games, quotes, expected_value
-- Each bet settled at the closing total and at the best total that any quote of its game offers.
WITH bets AS (
  SELECT e.run_name, e.season, t.threshold, g.total_points, g.ou_line, e.ev_over > 10.0 * t.threshold AS is_over,
         CASE WHEN e.ev_over > 10.0 * t.threshold
              THEN (SELECT min(q.over_under) FROM quotes q WHERE q.game_id = e.game_id)
              ELSE (SELECT max(q.over_under) FROM quotes q WHERE q.game_id = e.game_id) END AS best
  FROM expected_value e
  JOIN labelled_games g ON g.game_id = e.game_id
  CROSS JOIN (SELECT unnest([0.01, 0.03, 0.05, 0.07, 0.10]::DOUBLE[]) AS threshold) t
  WHERE e.ev_over > 10.0 * t.threshold OR e.ev_under > 10.0 * t.threshold
)
SELECT run_name, season, threshold, count(*) AS bets, count(*) FILTER (WHERE best <> ou_line) AS improved,
       CAST(sum(CASE WHEN (total_points > ou_line) = is_over THEN 10.0 * (1.909::DOUBLE - 1.0) ELSE -10.0 END) AS DOUBLE) AS profit,
       CAST(sum(CASE WHEN total_points = best THEN 0.0
                     WHEN (total_points > best) = is_over THEN 10.0 * (1.909::DOUBLE - 1.0) ELSE -10.0 END) AS DOUBLE) AS best_profit,
       count(*) FILTER (WHERE total_points = best) AS best_pushes
FROM bets
GROUP BY run_name, season, threshold
