-- requires: chronological_order
-- Seasons among modelled games, with row counts and first position.
SELECT season, count(*) AS rows, min(seq) AS first_seq FROM chronological_order GROUP BY season
