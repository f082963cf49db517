-- uses: trade_exports
WITH yearly AS (
    SELECT market_id, year(month_date)::INTEGER AS trade_year, avg(cpo_price) AS mean_cpo_price
    FROM raw_prices
    WHERE isfinite(cpo_price)
    GROUP BY ALL
), valued AS (
    SELECT * FROM trade_exports WHERE is_reliable AND export_value_usd IS NOT NULL
)
SELECT market_id, trade_year, mean_cpo_price, count(partner_code) AS partner_count,
    sum(export_qty_tonnes) AS export_tonnes, sum(export_value_usd) / export_tonnes AS unit_value_usd,
    unit_value_usd / nullif(mean_cpo_price, 0) AS price_ratio
FROM yearly LEFT JOIN markets USING (market_id) LEFT JOIN valued USING (reporter_code, trade_year)
GROUP BY market_id, trade_year, mean_cpo_price
