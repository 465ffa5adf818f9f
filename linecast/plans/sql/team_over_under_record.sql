-- requires: totals_dataset
-- Per team and season, played lined regular-season games against the closing total.
WITH sides AS (
  SELECT home_team AS team, season, actual_total, closing_total, over_result, push
  FROM totals_dataset WHERE home_points IS NOT NULL AND away_points IS NOT NULL
  UNION ALL
  SELECT away_team AS team, season, actual_total, closing_total, over_result, push
  FROM totals_dataset WHERE home_points IS NOT NULL AND away_points IS NOT NULL
)
SELECT team, season,
       count(*) AS games,
       count(*) FILTER (WHERE over_result = 1) AS overs,
       count(*) FILTER (WHERE over_result = 0) AS unders,
       count(*) FILTER (WHERE push) AS pushes,
       avg(actual_total) AS avg_total,
       avg(closing_total) AS avg_line,
       CASE WHEN count(*) FILTER (WHERE over_result IS NOT NULL) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE over_result = 1) * 1.0 / count(*) FILTER (WHERE over_result IS NOT NULL) END AS over_share
FROM sides
GROUP BY team, season
