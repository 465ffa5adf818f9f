-- requires: min_history_games
-- Modelled games numbered 0..n-1 by kick-off, then game id.
SELECT game_id, date, season, (row_number() OVER (ORDER BY date, game_id) - 1)::BIGINT AS seq
FROM min_history_games
