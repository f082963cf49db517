-- uses: current_closes
SELECT venue_id, ticker, min(quote_date) AS first_date, max(quote_date) AS last_date, count(*)::INTEGER AS day_count,
    close_price
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY venue_id, ticker ORDER BY quote_date)
            - row_number() OVER (PARTITION BY venue_id, ticker, close_price ORDER BY quote_date) AS spell
    FROM current_closes
)
GROUP BY venue_id, ticker, close_price, spell
HAVING count(*) >= 10
