-- requires: labelled_games
-- Stored scores with a probability, one per score id, with the game's label.
SELECT s.run_name, s.game_id, s.season, s.p, l.went_over
FROM (SELECT DISTINCT score_id, run_name, game_id, season, p FROM model_scores WHERE p IS NOT NULL) s
JOIN labelled_games l ON l.game_id = s.game_id
