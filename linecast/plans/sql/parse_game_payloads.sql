-- requires: payload_records
-- Typed game rows from games bodies, camelCase or snake_case keys.
WITH r AS (
  SELECT body_id, pos, rec,
         json_extract_string(rec, '$.id') AS id_t,
         json_extract_string(rec, '$.season') AS season_t,
         json_extract_string(rec, '$.week') AS week_t,
         coalesce(json_extract_string(rec, '$.home_points'), json_extract_string(rec, '$.homePoints')) AS hp_t,
         coalesce(json_extract_string(rec, '$.away_points'), json_extract_string(rec, '$.awayPoints')) AS ap_t,
         coalesce(json_extract_string(rec, '$.venue_id'), json_extract_string(rec, '$.venueId')) AS vid_t
  FROM payload_records WHERE feed = 'games'
),
w AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(hp_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(trim(hp_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS hp,
    CASE WHEN regexp_matches(trim(ap_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(trim(ap_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS ap
  FROM r
)
SELECT body_id, pos,
  CASE WHEN regexp_matches(trim(id_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(trim(id_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS BIGINT) END AS game_id,
  CASE WHEN regexp_matches(trim(season_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(trim(season_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS season,
  CASE WHEN regexp_matches(trim(week_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(trim(week_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS week,
  coalesce(json_extract_string(rec, '$.season_type'), json_extract_string(rec, '$.seasonType')) AS season_type,
  coalesce(json_extract_string(rec, '$.start_date'), json_extract_string(rec, '$.startDate')) AS start_date,
  coalesce(CASE WHEN json_type(rec, '$.neutral_site') = 'BOOLEAN' THEN json_extract(rec, '$.neutral_site')::BOOLEAN END,
           CASE WHEN json_type(rec, '$.neutralSite') = 'BOOLEAN' THEN json_extract(rec, '$.neutralSite')::BOOLEAN END) AS neutral_site,
  coalesce(CASE WHEN json_type(rec, '$.conference_game') = 'BOOLEAN' THEN json_extract(rec, '$.conference_game')::BOOLEAN END,
           CASE WHEN json_type(rec, '$.conferenceGame') = 'BOOLEAN' THEN json_extract(rec, '$.conferenceGame')::BOOLEAN END) AS conference_game,
  coalesce(json_extract_string(rec, '$.home_team'), json_extract_string(rec, '$.homeTeam')) AS home_team,
  coalesce(json_extract_string(rec, '$.away_team'), json_extract_string(rec, '$.awayTeam')) AS away_team,
  hp AS home_points, ap AS away_points,
  json_extract_string(rec, '$.venue') AS venue,
  CASE WHEN regexp_matches(trim(vid_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(trim(vid_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS BIGINT) END AS venue_id,
  coalesce(hp, 0) + coalesce(ap, 0) AS actual_total
FROM w
