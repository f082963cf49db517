-- The supply estimates that have an amount and say which figure it is.
SELECT country_code, commodity_code, market_year, attribute_id, line_id, amount
FROM supply_estimates
WHERE country_code IS NOT NULL AND commodity_code IS NOT NULL AND market_year IS NOT NULL
    AND attribute_id IS NOT NULL AND isfinite(amount)
