-- uses: stream_quote_upsert
SELECT venue_id, ticker, date_trunc('month', quote_date)::DATE AS month_date, count(*) AS day_count,
    avg(close_price) AS mean_close, min(close_price) AS low_close, max(close_price) AS high_close,
    max(quote_date) AS last_date, arg_max(close_price, quote_date) AS last_close
FROM stream_quote_upsert
GROUP BY ALL
