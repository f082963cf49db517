-- The price months that have both palm oil and crude.
-- uses: commodity_prices
SELECT *, brent_crude_usd * 7.3::DOUBLE AS gasoil
FROM commodity_prices
WHERE cpo_price IS NOT NULL AND brent_crude_usd IS NOT NULL
