-- Every delivered game row with its actual total.
SELECT game_id, season, week, season_type, start_date, neutral_site, conference_game,
       home_team, away_team, home_points, away_points, venue, venue_id,
       coalesce(home_points, 0) + coalesce(away_points, 0) AS actual_total,
       arrival_seq
FROM games
