-- Quote deliveries whose id is unparsable or names no game.
WITH parsed AS (
  SELECT arrival_seq, game_id AS game_id_text, season,
         CASE WHEN regexp_matches(trim(game_id), '^\s*([+-]?[0-9]+)(\.0*)?\s*$')
              THEN TRY_CAST(regexp_extract(trim(game_id), '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS BIGINT) END AS gid,
         CAST(coalesce(len(list_filter(lines, lambda q: q.over_under IS NOT NULL AND NOT isnan(q.over_under))), 0) AS INTEGER) AS n_quotes
  FROM game_lines
)
SELECT arrival_seq, game_id_text, season,
       CASE WHEN gid IS NULL THEN 'unparsable' ELSE 'no_game' END AS reason,
       n_quotes
FROM parsed
WHERE gid IS NULL OR gid NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL)
