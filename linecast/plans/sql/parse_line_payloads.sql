-- requires: payload_records
-- One row per quote with a total from lines bodies.
WITH r AS (
  SELECT body_id, pos, rec,
         json_extract_string(rec, '$.id') AS id_t, json_extract_string(rec, '$.season') AS season_t,
         CASE WHEN json_type(rec, '$.lines') = 'ARRAY' THEN json_extract(rec, '$.lines[*]') END AS qs
  FROM payload_records WHERE feed = 'lines'
),
q AS (
  SELECT body_id, pos, id_t, season_t, unnest(range(CAST(len(qs) AS BIGINT))) AS qpos, unnest(qs) AS quote
  FROM r WHERE qs IS NOT NULL AND len(qs) > 0
),
t AS (
  SELECT *, TRY_CAST(json_extract_string(quote, '$.spread') AS DOUBLE) AS sp,
            TRY_CAST(json_extract_string(quote, '$.overUnder') AS DOUBLE) AS ou
  FROM q
)
SELECT body_id, pos, CAST(qpos AS INTEGER) AS qpos,
  CASE WHEN regexp_matches(trim(id_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(trim(id_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS BIGINT) END AS game_id,
  CASE WHEN regexp_matches(trim(season_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(trim(season_t), '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS season,
  json_extract_string(quote, '$.provider') AS provider,
  CASE WHEN isfinite(sp) THEN sp END AS spread,
  CASE WHEN isfinite(ou) THEN ou END AS over_under
FROM t
WHERE isfinite(ou)
