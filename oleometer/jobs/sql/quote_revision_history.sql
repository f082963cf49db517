WITH changes AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM quote_feed WHERE isfinite(close_price))
    QUALIFY close_price IS DISTINCT FROM
        lag(close_price) OVER (PARTITION BY venue_id, ticker, quote_date ORDER BY fetch_id)
)
SELECT venue_id, ticker, quote_date, row_number() OVER (versions ORDER BY fetch_id)::INTEGER AS version_no,
    close_price, fetch_id, fetched_at AS valid_from, lead(fetched_at) OVER (versions ORDER BY fetch_id) AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY venue_id, ticker, quote_date)
QUALIFY count(*) OVER versions > 1
