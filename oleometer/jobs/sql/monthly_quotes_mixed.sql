-- uses: stream_quote_upsert
WITH days AS (
    SELECT *, date_trunc('month', quote_date)::DATE AS month_date FROM stream_quote_upsert
), calendar AS (
    SELECT venue_id, ticker,
        unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE AS month_date
    FROM days
    GROUP BY venue_id, ticker
)
SELECT venue_id, ticker, month_date, CASE WHEN ticker LIKE '%=X' THEN 'mean' ELSE 'last' END AS rule_name,
    count(close_price) AS day_count,
    CASE
        WHEN ticker LIKE '%=X' THEN avg(1 / nullif(close_price, 0))
        WHEN ticker = 'ZS=F' THEN arg_max(close_price, quote_date) / 100
        ELSE arg_max(close_price, quote_date)
    END AS monthly_value
FROM calendar LEFT JOIN days USING (venue_id, ticker, month_date)
GROUP BY venue_id, ticker, month_date
