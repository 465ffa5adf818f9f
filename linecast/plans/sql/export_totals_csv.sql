-- requires: totals_dataset
-- The totals dataset as CSV text, NULL as the empty field.
SELECT coalesce(CAST(game_id AS VARCHAR), '') AS game_id, coalesce(CAST(season AS VARCHAR), '') AS season,
       coalesce(CAST(week AS VARCHAR), '') AS week, coalesce(start_date, '') AS start_date,
       coalesce(CAST(neutral_site AS VARCHAR), '') AS neutral_site,
       coalesce(CAST(conference_game AS VARCHAR), '') AS conference_game,
       coalesce(home_team, '') AS home_team, coalesce(away_team, '') AS away_team,
       coalesce(CAST(home_points AS VARCHAR), '') AS home_points, coalesce(CAST(away_points AS VARCHAR), '') AS away_points,
       coalesce(CAST(actual_total AS VARCHAR), '') AS actual_total, coalesce(CAST(venue_id AS VARCHAR), '') AS venue_id,
       coalesce(CAST(closing_total AS VARCHAR), '') AS closing_total,
       coalesce(CAST(closing_spread AS VARCHAR), '') AS closing_spread, coalesce(provider, '') AS provider,
       coalesce(CAST(actual_total_minus_total AS VARCHAR), '') AS actual_total_minus_total,
       coalesce(CAST(push AS VARCHAR), '') AS push, coalesce(CAST(over_result AS VARCHAR), '') AS over_result
FROM totals_dataset
