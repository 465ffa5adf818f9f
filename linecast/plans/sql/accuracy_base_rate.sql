-- requires: scored_rows
-- Rows, share of overs and accuracy of predicting over when p > 0.5.
SELECT run_name, season, count(*) AS n, avg(went_over::DOUBLE) AS base_rate,
       CAST(avg(CASE WHEN (p > 0.5)::INTEGER = went_over THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS accuracy
FROM scored_rows GROUP BY run_name, season
