-- requires: scored_rows
-- Exact ROC area by pairwise comparison of positive and negative scores (ties count half).
WITH pos AS (SELECT run_name, season, p FROM scored_rows WHERE went_over = 1),
neg AS (SELECT run_name, season, p FROM scored_rows WHERE went_over = 0),
counts AS (
  SELECT run_name, season, sum(went_over)::BIGINT AS positives, sum(1 - went_over)::BIGINT AS negatives
  FROM scored_rows GROUP BY run_name, season
),
pairs AS (
  SELECT pos.run_name, pos.season,
         CAST(sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) AS DOUBLE) AS credit
  FROM pos JOIN neg ON pos.run_name = neg.run_name AND pos.season = neg.season
  GROUP BY pos.run_name, pos.season
)
SELECT c.run_name, c.season, c.positives, c.negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN p.credit / (c.positives * c.negatives) END AS auc
FROM counts c LEFT JOIN pairs p ON p.run_name = c.run_name AND p.season = c.season
