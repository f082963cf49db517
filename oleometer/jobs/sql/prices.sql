-- The stored prices, with null for NaN and infinities.
SELECT market_id, month_date,
    CASE WHEN isfinite(cpo_price) THEN cpo_price END AS cpo_price,
    CASE WHEN isfinite(soyoil_price) THEN soyoil_price END AS soyoil_price,
    CASE WHEN isfinite(sunflower_price) THEN sunflower_price END AS sunflower_price,
    CASE WHEN isfinite(rapeseed_price) THEN rapeseed_price END AS rapeseed_price
FROM raw_prices
