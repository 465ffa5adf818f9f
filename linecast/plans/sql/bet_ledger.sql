-- requires: expected_value
-- The side bet at threshold 0.01, whether it won, and its payout.
WITH sided AS (
  SELECT *, CASE WHEN ev_over > 10.0 * 0.01::DOUBLE THEN 'over'
                 WHEN ev_under > 10.0 * 0.01::DOUBLE THEN 'under' END AS side
  FROM expected_value
)
SELECT run_name, game_id, season, side,
       CASE WHEN side = 'over' THEN went_over = 1 WHEN side = 'under' THEN went_over = 0 END AS won,
       CAST(CASE WHEN side IS NULL THEN 0.0
            WHEN (side = 'over' AND went_over = 1) OR (side = 'under' AND went_over = 0) THEN 10.0 * (1.909::DOUBLE - 1.0)
            ELSE -10.0 END AS DOUBLE) AS pay
FROM sided
