-- uses: gas_oil_months
SELECT market_id,
    CASE WHEN base < 0 THEN 'PROFITABLE' WHEN base < 150 THEN 'MARGINAL' ELSE 'COSTLY' END AS base_zone,
    CASE WHEN other < 0 THEN 'PROFITABLE' WHEN other < 150 THEN 'MARGINAL' ELSE 'COSTLY' END AS other_zone,
    count(*) AS month_count, max(abs(base - other)) AS max_difference
FROM (
    SELECT market_id, cpo_price - gasoil AS base, cpo_price - brent_crude_usd * 7.33::DOUBLE AS other
    FROM gas_oil_months
)
GROUP BY ALL
