-- requires: scored_rows
-- Mean squared difference between p and the label.
SELECT run_name, season, count(*) AS n, avg((p - went_over) * (p - went_over)) AS brier
FROM scored_rows GROUP BY run_name, season
