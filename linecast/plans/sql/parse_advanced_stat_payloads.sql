-- requires: payload_records
-- Per game and team efficiency from advanced bodies; earliest record per key.
WITH r AS (
  SELECT body_id, pos, season,
    CASE WHEN regexp_matches(trim(json_extract_string(rec, '$.gameId')), '^\s*([+-]?[0-9]+)(\.0*)?\s*$')
         THEN TRY_CAST(regexp_extract(trim(json_extract_string(rec, '$.gameId')), '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS BIGINT) END AS game_id,
    json_extract_string(rec, '$.team') AS team,
    TRY_CAST(json_extract_string(rec, '$.offense.ppa') AS DOUBLE) AS o1,
    TRY_CAST(json_extract_string(rec, '$.offense.successRate') AS DOUBLE) AS o2,
    TRY_CAST(json_extract_string(rec, '$.offense.explosiveness') AS DOUBLE) AS o3,
    TRY_CAST(json_extract_string(rec, '$.defense.ppa') AS DOUBLE) AS d1,
    TRY_CAST(json_extract_string(rec, '$.defense.successRate') AS DOUBLE) AS d2,
    TRY_CAST(json_extract_string(rec, '$.defense.explosiveness') AS DOUBLE) AS d3
  FROM payload_records WHERE feed = 'advanced'
)
SELECT game_id, team,
       CASE WHEN isfinite(o1) THEN o1 END AS off_ppa, CASE WHEN isfinite(o2) THEN o2 END AS off_success_rate,
       CASE WHEN isfinite(o3) THEN o3 END AS off_explosiveness, CASE WHEN isfinite(d1) THEN d1 END AS def_ppa,
       CASE WHEN isfinite(d2) THEN d2 END AS def_success_rate, CASE WHEN isfinite(d3) THEN d3 END AS def_explosiveness,
       season
FROM r
WHERE coalesce(game_id <> 0 AND team <> '', false)
QUALIFY row_number() OVER (PARTITION BY game_id, team ORDER BY body_id, pos) = 1
