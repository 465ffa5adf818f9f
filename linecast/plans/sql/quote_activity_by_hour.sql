-- requires: received_quotes
-- Quotes and their mean total per hour and provider, for hours that end an hour before the last quote or earlier.
SELECT date_trunc('hour', received_at) AS hour, provider, count(*) AS quotes, avg(over_under) AS avg_total
FROM received_quotes
WHERE date_trunc('hour', received_at) + INTERVAL 1 HOUR <= (SELECT max(received_at) - INTERVAL 1 HOUR FROM received_quotes)
GROUP BY ALL
