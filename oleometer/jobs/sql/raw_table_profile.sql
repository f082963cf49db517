WITH cells (table_name, series_id, dated, column_name, cell) AS (
    SELECT 'raw_prices', * FROM raw_prices
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (cpo_price, soyoil_price, sunflower_price, rapeseed_price))
    UNION ALL
    SELECT 'raw_closes', * FROM raw_closes UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        usd_myr, usd_idr, usd_inr, usd_cny, brent_crude_usd, soybean_futures_usd
    ))
    UNION ALL
    SELECT 'raw_supply', market_id, make_date(market_year, 10, 1), column_name, cell
    FROM raw_supply UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        production_1000mt, industrial_consumption_1000mt, exports_1000mt, ending_stocks_1000mt
    ))
    UNION ALL
    SELECT 'raw_index', market_id, month_date, 'fao_veg_oil_index', fao_veg_oil_index FROM raw_index
)
SELECT table_name, series_id, column_name, count(*) AS row_count,
    count(*) - count(*) FILTER (isfinite(cell)) AS null_count, min(dated) AS first_date, max(dated) AS last_date,
    min(cell) FILTER (isfinite(cell)) AS min_value, max(cell) FILTER (isfinite(cell)) AS max_value,
    avg(cell) FILTER (isfinite(cell)) AS mean_value
FROM cells
GROUP BY ALL
