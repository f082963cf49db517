-- uses: commodity_prices, currency_rates, monthly_supply, all_spreads
SELECT table_name, row_count, series_count,
    strftime(first_month, '%Y-%m') AS first_month, strftime(last_month, '%Y-%m') AS last_month,
    CASE WHEN row_count = 0 THEN 'empty' ELSE 'ok' END AS status
FROM (
    SELECT 'commodity_prices', count(*), count(DISTINCT market_id), min(month_date), max(month_date)
    FROM commodity_prices
    UNION ALL
    SELECT 'currency_rates', count(*), count(DISTINCT venue_id), min(month_date), max(month_date) FROM currency_rates
    UNION ALL
    SELECT 'monthly_supply', count(*), count(DISTINCT market_id), min(month_date), max(month_date) FROM monthly_supply
    UNION ALL
    SELECT 'all_spreads', count(*), count(DISTINCT market_id), min(month_date), max(month_date) FROM all_spreads
    UNION ALL
    SELECT 'oil_index', count(*), count(DISTINCT market_id), min(month_date), max(month_date) FROM raw_index
) written (table_name, row_count, series_count, first_month, last_month)
