-- requires: totals_dataset
-- Over/under outcomes of the totals dataset by season and closing provider.
SELECT season, provider,
       count(*) AS games,
       count(*) FILTER (WHERE over_result = 1) AS overs,
       count(*) FILTER (WHERE over_result = 0) AS unders,
       count(*) FILTER (WHERE push) AS pushes,
       CASE WHEN count(*) FILTER (WHERE over_result IS NOT NULL) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE over_result = 1) * 1.0 / count(*) FILTER (WHERE over_result IS NOT NULL) END AS over_share,
       avg(actual_total_minus_total) AS avg_margin
FROM totals_dataset
GROUP BY season, provider
