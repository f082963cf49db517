-- uses: commodity_prices, currency_rates, monthly_supply, all_spreads
WITH keys (table_name, series_id, month_date, copies) AS (
    SELECT 'commodity_prices', market_id, month_date, count(*) FROM commodity_prices GROUP BY ALL
    UNION ALL SELECT 'currency_rates', venue_id, month_date, count(*) FROM currency_rates GROUP BY ALL
    UNION ALL SELECT 'monthly_supply', market_id, month_date, count(*) FROM monthly_supply GROUP BY ALL
    UNION ALL SELECT 'all_spreads', market_id, month_date, count(*) FROM all_spreads GROUP BY ALL
), tested AS (
    SELECT *
    FROM (VALUES ('commodity_prices'), ('currency_rates'), ('monthly_supply'), ('all_spreads')) listed (table_name)
    LEFT JOIN keys USING (table_name)
), results (table_name, column_name, check_name, failures) AS (
    SELECT table_name, 'month_date', 'unique', count(*) FILTER (copies > 1) FROM tested GROUP BY table_name
    UNION ALL
    SELECT table_name, 'month_date', 'not_null', coalesce(sum(copies) FILTER (month_date IS NULL), 0)::BIGINT
    FROM tested
    GROUP BY table_name
    UNION ALL SELECT 'commodity_prices', 'cpo_price', 'not_null', count(*) - count(cpo_price) FROM commodity_prices
    UNION ALL SELECT 'currency_rates', 'usd_myr', 'not_null', count(*) - count(usd_myr) FROM currency_rates
)
SELECT *, 'error' AS severity, failures = 0 AS passed FROM results
