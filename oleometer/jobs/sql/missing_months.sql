WITH present (table_name, series_id, month_date) AS (
    SELECT 'raw_prices', market_id, month_date FROM raw_prices
    UNION SELECT 'raw_index', market_id, month_date FROM raw_index
    UNION SELECT 'raw_closes', venue_id, date_trunc('month', quote_date)::DATE FROM raw_closes
)
SELECT *, strftime(month_date, '%Y-%m') AS period_text
FROM (
    SELECT table_name, series_id,
        unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE AS month_date
    FROM present
    GROUP BY table_name, series_id
    EXCEPT
    SELECT * FROM present
)
