-- requires: payload_records
-- Keys of every record, sorted and distinct.
SELECT body_id, feed, season, pos,
       CAST(len(list_distinct(json_keys(rec))) AS INTEGER) AS n_keys,
       list_sort(list_distinct(json_keys(rec))) AS keys
FROM payload_records
