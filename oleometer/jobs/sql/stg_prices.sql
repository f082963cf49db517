-- uses: commodity_prices
SELECT market_id, month_date,
    printf('%.15g', cpo_price)::DECIMAL(10, 2) AS cpo_price,
    printf('%.15g', soyoil_price)::DECIMAL(10, 2) AS soyoil_price,
    printf('%.15g', sunflower_price)::DECIMAL(10, 2) AS sunflower_price,
    printf('%.15g', rapeseed_price)::DECIMAL(10, 2) AS rapeseed_price,
    printf('%.15g', brent_crude_usd)::DECIMAL(10, 2) AS brent_crude_usd,
    printf('%.15g', soybean_futures_usd)::DECIMAL(10, 4) AS soybean_futures_usd
FROM commodity_prices
