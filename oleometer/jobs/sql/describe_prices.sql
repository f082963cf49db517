-- uses: prices
SELECT market_id, column_name, count(price) AS value_count, avg(price) AS mean_value, stddev_samp(price) AS std_value,
    min(price) AS min_value, quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
    quantile_cont(price, 0.75) AS p75, max(price) AS max_value
FROM prices UNPIVOT INCLUDE NULLS (price FOR column_name IN (cpo_price, soyoil_price, sunflower_price, rapeseed_price))
GROUP BY ALL
