SELECT fetched_at::DATE AS delivery_date, ticker, count(*) AS row_count,
    count(*) FILTER (isfinite(close_price) IS NOT TRUE) AS missing_count,
    count(*) FILTER (isfinite(close_price) AND close_price <= 0) AS nonpositive_count,
    count(*) FILTER (fetched_at::DATE - quote_date > 35) AS backfill_count,
    min(quote_date) AS first_quote_date, max(quote_date) AS last_quote_date
FROM quote_feed
GROUP BY ALL
