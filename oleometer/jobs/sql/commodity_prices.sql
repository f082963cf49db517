-- uses: prices, closes
WITH futures AS (
    SELECT venue_id, date_trunc('month', quote_date)::DATE AS month_date,
        arg_max(brent_crude_usd, quote_date) FILTER (brent_crude_usd IS NOT NULL) AS brent_crude_usd,
        arg_max(soybean_futures_usd, quote_date) FILTER (soybean_futures_usd IS NOT NULL) AS soybean_futures_usd
    FROM closes
    GROUP BY ALL
)
SELECT prices.*, brent_crude_usd, soybean_futures_usd
FROM prices LEFT JOIN markets USING (market_id) LEFT JOIN futures USING (venue_id, month_date)
