-- Games and mean total of each UTC game day, deliveries received a week after the day or later apart.
WITH dated AS (
  SELECT CAST(TRY_CAST(start_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day, game_id, arrival_seq,
         home_points + away_points AS total, CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received
  FROM games WHERE TRY_CAST(start_date AS TIMESTAMPTZ) IS NOT NULL
),
firsts AS (
  SELECT *, received >= day + INTERVAL 8 DAY AS late FROM dated
  QUALIFY row_number() OVER (PARTITION BY day, received >= day + INTERVAL 8 DAY, game_id ORDER BY arrival_seq) = 1
)
SELECT day, late, count(*) AS games, count(total) AS played, avg(total) AS avg_total FROM firsts GROUP BY day, late
