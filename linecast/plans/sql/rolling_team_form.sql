-- requires: team_game_rows
-- Form over the five latest rows of the same team strictly before kick-off, by self-join.
WITH pairs AS (
  SELECT q.game_id AS q_game_id, q.is_home AS q_is_home,
         h.points_for, h.points_against, h.total, h.ou_line, h.off_ppa, h.success_rate, h.def_ppa,
         row_number() OVER (PARTITION BY q.game_id, q.is_home ORDER BY h.date DESC, h.game_id DESC) AS k
  FROM team_game_rows q
  JOIN team_game_rows h ON h.team = q.team AND h.date < q.date
  WHERE q.date IS NOT NULL
),
hist AS (SELECT * FROM pairs WHERE k <= 5)
SELECT q.game_id, q.team, q.is_home,
       CAST(count(h.total) AS INTEGER) AS n_hist,
       avg(h.points_for) AS avg_pts,
       avg(h.points_against) AS avg_pts_allowed,
       avg(h.total) AS avg_total,
       stddev_pop(h.total) AS std_total,
       avg(h.total - h.ou_line) AS avg_residual_total,
       avg(CASE WHEN h.total IS NULL THEN NULL WHEN h.total > h.ou_line THEN 1.0 ELSE 0.0 END) AS over_rate_last5,
       avg(h.off_ppa) AS avg_ppa_off,
       avg(h.success_rate) AS avg_success_rate,
       avg(h.def_ppa) AS avg_ppa_def
FROM team_game_rows q
LEFT JOIN hist h ON h.q_game_id = q.game_id AND h.q_is_home = q.is_home
WHERE q.date IS NOT NULL
GROUP BY q.game_id, q.team, q.is_home
