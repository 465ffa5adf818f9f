-- requires: scored_rows
-- Per run and season, and pooled per run: n, base rate, accuracy, exact AUC and Brier.
WITH keyed AS (
  SELECT run_name, season, p, went_over FROM scored_rows
  UNION ALL
  SELECT run_name, NULL AS season, p, went_over FROM scored_rows
),
basic AS (
  SELECT run_name, season, count(*) AS n, avg(went_over::DOUBLE) AS base_rate,
         CAST(avg(CASE WHEN (p > 0.5)::INTEGER = went_over THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS accuracy,
         avg((p - went_over) * (p - went_over)) AS brier,
         CAST(sum(went_over) AS BIGINT) AS positives, CAST(sum(1 - went_over) AS BIGINT) AS negatives
  FROM keyed GROUP BY run_name, season
),
pairs AS (
  SELECT a.run_name, a.season,
         CAST(sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS DOUBLE) AS credit
  FROM keyed a JOIN keyed b
    ON a.run_name = b.run_name AND a.season IS NOT DISTINCT FROM b.season
   AND a.went_over = 1 AND b.went_over = 0
  GROUP BY a.run_name, a.season
)
SELECT x.run_name, x.season, x.n, x.base_rate, x.accuracy,
       CASE WHEN x.positives > 0 AND x.negatives > 0 THEN y.credit / (x.positives * x.negatives) END AS auc,
       x.brier
FROM basic x LEFT JOIN pairs y ON y.run_name = x.run_name AND y.season IS NOT DISTINCT FROM x.season
