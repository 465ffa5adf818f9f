-- requires: quotes
-- One row per quote that carries a total.
SELECT * FROM quotes
