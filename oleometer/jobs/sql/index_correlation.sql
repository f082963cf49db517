WITH matched AS (
    SELECT market_id, column_name,
        CASE WHEN isfinite(price) AND isfinite(fao_veg_oil_index) THEN price END AS x,
        CASE WHEN isfinite(price) AND isfinite(fao_veg_oil_index) THEN fao_veg_oil_index END AS y
    FROM (SELECT * FROM raw_prices JOIN raw_index USING (market_id, month_date))
    UNPIVOT INCLUDE NULLS (price FOR column_name IN (cpo_price, soyoil_price, sunflower_price, rapeseed_price))
)
SELECT market_id, column_name, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    coalesce(correlation > 0.9, false) AS is_redundant
FROM matched
GROUP BY market_id, column_name
