-- Per venue, ticker and day, the row of the latest download that has a close.
SELECT venue_id, ticker, quote_date, close_price, traded_lots, fetch_id, fetched_at
FROM quote_feed
WHERE isfinite(close_price)
QUALIFY row_number() OVER (PARTITION BY venue_id, ticker, quote_date ORDER BY fetch_id DESC) = 1
