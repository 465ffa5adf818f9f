-- requires: received_quotes
-- Runs of a game's quotes without a pause of over a day, closed an hour before the last quote or earlier.
WITH marked AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER w > INTERVAL 1 DAY, true) AS starts
  FROM received_quotes WHERE game_id IS NOT NULL WINDOW w AS (PARTITION BY game_id ORDER BY received_at)
),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY game_id ORDER BY received_at) AS burst FROM marked
)
SELECT game_id, min(received_at) AS first_quote, max(received_at) AS last_quote, count(*) AS quotes,
       min(over_under) AS lowest_total, max(over_under) AS highest_total
FROM numbered GROUP BY game_id, burst
HAVING max(received_at) + INTERVAL 1 DAY <= (SELECT max(received_at) - INTERVAL 1 HOUR FROM received_quotes)
