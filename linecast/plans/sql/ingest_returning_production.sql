-- Returning-production shares per season and team, first delivery per key.
WITH first AS (
  SELECT * FROM returning_production
  WHERE coalesce(season <> 0 AND team <> '', false)
  QUALIFY row_number() OVER (PARTITION BY season, team ORDER BY arrival_seq) = 1
)
SELECT season, team, conference,
       CASE WHEN isnan(percent_ppa) THEN NULL ELSE percent_ppa END AS total_ppa_pct,
       CASE WHEN isnan(percent_passing_ppa) THEN NULL ELSE percent_passing_ppa END AS passing_ppa_pct,
       CASE WHEN isnan(percent_receiving_ppa) THEN NULL ELSE percent_receiving_ppa END AS receiving_ppa_pct,
       CASE WHEN isnan(percent_rushing_ppa) THEN NULL ELSE percent_rushing_ppa END AS rushing_ppa_pct,
       CASE WHEN isnan(usage) THEN NULL ELSE usage END AS usage_pct,
       CASE WHEN isnan(passing_usage) THEN NULL ELSE passing_usage END AS passing_usage_pct,
       CASE WHEN isnan(receiving_usage) THEN NULL ELSE receiving_usage END AS receiving_usage_pct,
       CASE WHEN isnan(rushing_usage) THEN NULL ELSE rushing_usage END AS rushing_usage_pct
FROM first
