-- requires: labelled_games, rolling_team_form
-- Labelled games whose both teams have at least two history rows.
SELECT l.game_id, l.season, l.date, l.went_over, h.n_hist AS home_n_hist, a.n_hist AS away_n_hist
FROM labelled_games l
JOIN rolling_team_form h ON h.game_id = l.game_id AND h.is_home
JOIN rolling_team_form a ON a.game_id = l.game_id AND NOT a.is_home
WHERE h.n_hist >= 2 AND a.n_hist >= 2
