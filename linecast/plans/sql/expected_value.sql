-- requires: scored_rows
-- Expected profit of a 10-unit over bet and under bet at decimal odds 1.909.
SELECT run_name, game_id, season, p, went_over,
       p * (10.0 * (1.909::DOUBLE - 1.0)) - (1.0 - p) * 10.0 AS ev_over,
       (1.0 - p) * (10.0 * (1.909::DOUBLE - 1.0)) - p * 10.0 AS ev_under
FROM scored_rows
