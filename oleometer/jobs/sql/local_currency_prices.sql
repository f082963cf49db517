-- uses: prices, currency_rates
WITH converted AS (
    SELECT market_id, month_date, upper(rate_name[5:]) AS currency_code, units_per_usd,
        cpo_price * units_per_usd AS local_price
    FROM (
        SELECT * FROM prices LEFT JOIN markets USING (market_id) LEFT JOIN currency_rates USING (venue_id, month_date)
    ) UNPIVOT INCLUDE NULLS (units_per_usd FOR rate_name IN (usd_myr, usd_idr, usd_inr, usd_cny))
), base AS (
    SELECT market_id, currency_code, local_price AS base_price FROM converted WHERE month_date = DATE '2015-01-01'
)
SELECT converted.*, local_price / nullif(base_price, 0) * 100 AS local_indexed
FROM converted LEFT JOIN base USING (market_id, currency_code)
