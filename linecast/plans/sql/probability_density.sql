-- requires: scored_rows
-- Gaussian kernel density of p on a 200-point grid per run and season.
WITH st AS (
  SELECT run_name, season, count(*) AS n, stddev_samp(p) AS s, min(p) AS lo_p, max(p) AS hi_p
  FROM scored_rows GROUP BY run_name, season
  HAVING count(*) >= 2 AND stddev_samp(p) > 0
),
bw AS (SELECT *, s * pow(n::DOUBLE, -0.2) AS h FROM st),
grid AS (
  SELECT run_name, season, n, h, i,
         CASE WHEN i = 199 THEN hi_p + 3 * h ELSE (lo_p - 3 * h) + i * (((hi_p + 3 * h) - (lo_p - 3 * h)) / 199.0) END AS x
  FROM bw, range(200) r(i)
)
SELECT g.run_name, g.season, CAST(g.i AS INTEGER) AS i, g.x,
       sum(exp(-((g.x - s.p) * (g.x - s.p)) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN scored_rows s ON s.run_name = g.run_name AND s.season = g.season
GROUP BY g.run_name, g.season, g.i, g.x, g.n, g.h
