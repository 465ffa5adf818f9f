-- One row per quote that carries a total, with the delivery's id read as a whole number.
SELECT
  CASE WHEN regexp_matches(trim(game_id), '^\s*([+-]?[0-9]+)(\.0*)?\s*$')
       THEN TRY_CAST(regexp_extract(trim(game_id), '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS BIGINT) END AS game_id,
  game_id AS game_id_text,
  season,
  q.provider AS provider,
  CASE WHEN isnan(q.spread) THEN NULL ELSE q.spread END AS spread,
  q.over_under AS over_under,
  arrival_seq,
  CAST(qpos AS INTEGER) AS qpos
FROM (
  SELECT game_id, season, arrival_seq, unnest(lines) AS q, unnest(range(len(lines))) AS qpos
  FROM game_lines
  WHERE lines IS NOT NULL AND len(lines) > 0
) exploded
WHERE q.over_under IS NOT NULL AND NOT isnan(q.over_under)
