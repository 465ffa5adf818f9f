-- requires: totals_dataset
-- Returns of betting every over or every under, at every level of four kinds of games.
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(season) = 0 THEN 'season' END, CASE WHEN grouping(provider) = 0 THEN 'provider' END,
                                 CASE WHEN grouping(conference_game) = 0 THEN 'conference_game' END,
                                 CASE WHEN grouping(neutral_site) = 0 THEN 'neutral_site' END), ''), 'all') AS level,
       season, provider, conference_game, neutral_site,
       count(*) AS games, count(*) FILTER (over_result = 1) AS overs, count(*) FILTER (over_result = 0) AS unders, count(*) FILTER (push) AS pushes,
       count(*) FILTER (over_result = 1) / nullif(count(over_result), 0) AS over_share,
       100 * (0.909 * count(*) FILTER (over_result = 1) - count(*) FILTER (over_result = 0)) / nullif(count(over_result), 0) AS over_roi_pct,
       100 * (0.909 * count(*) FILTER (over_result = 0) - count(*) FILTER (over_result = 1)) / nullif(count(over_result), 0) AS under_roi_pct
FROM totals_dataset
WHERE home_points IS NOT NULL AND away_points IS NOT NULL
GROUP BY CUBE (season, provider, conference_game, neutral_site)
