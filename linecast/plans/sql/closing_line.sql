-- requires: quotes
-- The most preferred provider's quote per parsed game id.
SELECT game_id, over_under AS closing_total, spread AS closing_spread, provider
FROM quotes
WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY game_id
  ORDER BY coalesce(list_position(['William Hill (New Jersey)', 'DraftKings', 'ESPN Bet', 'Bovada',
                                   'Caesars Sportsbook (Colorado)'], provider), 6),
           arrival_seq, qpos) = 1
