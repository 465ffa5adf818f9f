-- requires: scored_rows
-- Counts in 25 equal bins from each group's own min to max p.
WITH b AS (
  SELECT run_name, season, min(p) AS lo, max(p) AS hi, (max(p) - min(p)) / 25.0 AS w
  FROM scored_rows GROUP BY run_name, season
),
grid AS (
  SELECT b.*, k AS bin FROM b, range(25) r(k) WHERE b.hi > b.lo OR k = 0
),
binned AS (
  SELECT s.run_name, s.season,
         CASE WHEN b.hi > b.lo THEN (SELECT count(*) FROM range(1, 25) r(k) WHERE b.lo + k * b.w <= s.p) ELSE 0 END AS bin
  FROM scored_rows s JOIN b ON b.run_name = s.run_name AND b.season = s.season
)
SELECT g.run_name, g.season, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.w AS bin_lo,
       g.lo + (g.bin + 1) * g.w AS bin_hi,
       (SELECT count(*) FROM binned x WHERE x.run_name = g.run_name AND x.season = g.season AND x.bin = g.bin) AS n
FROM grid g
