-- uses: prices, closes, supply_years
WITH months (source_name, series_id, month_date) AS (
    SELECT 'prices', market_id, month_date FROM prices
    WHERE coalesce(cpo_price, soyoil_price, sunflower_price, rapeseed_price) IS NOT NULL
    UNION ALL
    SELECT 'closes', venue_id, date_trunc('month', quote_date)::DATE FROM closes
    WHERE coalesce(usd_myr, usd_idr, usd_inr, usd_cny, brent_crude_usd, soybean_futures_usd) IS NOT NULL
    UNION ALL
    SELECT 'supply', market_id, make_date(market_year, 10, 1) FROM supply_years
    WHERE coalesce(production_1000mt, industrial_consumption_1000mt, exports_1000mt, ending_stocks_1000mt) IS NOT NULL
    UNION ALL
    SELECT 'index', market_id, month_date FROM raw_index WHERE isfinite(fao_veg_oil_index)
), latest AS (
    SELECT source_name, series_id, max(month_date) AS last_month,
        max(max(month_date)) OVER (PARTITION BY source_name) AS newest_month
    FROM months
    GROUP BY source_name, series_id
), expected AS (
    SELECT market_id, unnest(['prices', 'closes', 'supply', 'index']) AS source_name,
        unnest([market_id, venue_id, market_id, market_id]) AS series_id
    FROM markets
)
SELECT market_id, source_name, last_month, date_diff('month', last_month, newest_month)::INTEGER AS months_behind,
    (months_behind < 2) IS NOT TRUE AS is_stale
FROM expected LEFT JOIN latest USING (source_name, series_id)
