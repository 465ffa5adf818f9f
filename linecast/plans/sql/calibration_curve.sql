-- requires: scored_rows
-- Reliability table in ten bins closed on the right (edges k * 0.1 as doubles).
SELECT run_name, season,
       CAST((SELECT count(*) FROM range(1, 10) r(k) WHERE k * 0.1::DOUBLE < p) AS INTEGER) AS bin,
       count(*) AS n, avg(p) AS mean_p, avg(went_over::DOUBLE) AS frac_pos
FROM scored_rows GROUP BY ALL
