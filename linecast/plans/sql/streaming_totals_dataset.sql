-- requires: totals_dataset
-- The totals dataset over the whole tables, in the streaming result's columns.
SELECT game_id, season, home_team, away_team, actual_total, closing_total, closing_spread, provider,
       actual_total_minus_total, push, over_result
FROM totals_dataset
