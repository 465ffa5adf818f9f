-- JSON object records of every body: array elements by position, or a lone object at 0.
WITH typed AS (
  SELECT body_id, feed, season, body,
         CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS t
  FROM feed_bodies
),
elements AS (
  SELECT body_id, feed, season, 0 AS pos, body::JSON AS rec FROM typed WHERE t = 'OBJECT'
  UNION ALL
  SELECT body_id, feed, season, unnest(range(CAST(json_array_length(body::JSON) AS BIGINT))) AS pos,
         unnest(json_extract(body::JSON, '$[*]')) AS rec
  FROM typed WHERE t = 'ARRAY' AND json_array_length(body::JSON) > 0
)
SELECT body_id, feed, season, CAST(pos AS INTEGER) AS pos, rec
FROM elements WHERE json_type(rec) = 'OBJECT'
