-- uses: stg_supply, stg_prices
SELECT market_id, month_date, market_year,
    round(production_1000mt * 0.001, 3)::DECIMAL(10, 3) AS production_mmt,
    round(industrial_consumption_1000mt * 0.001, 3)::DECIMAL(10, 3) AS biodiesel_allocation_mmt,
    round(exports_1000mt * 0.001, 3)::DECIMAL(10, 3) AS exports_mmt,
    round(ending_stocks_1000mt * 0.001, 3)::DECIMAL(10, 3) AS ending_stocks_mmt,
    biodiesel_share_pct, cpo_price, brent_crude_usd,
    round(cpo_price - brent_crude_usd * 7.3, 2)::DECIMAL(12, 2) AS pogo_spread,
    CASE
        WHEN cpo_price - brent_crude_usd * 7.3 < 0 THEN 'PROFITABLE'
        WHEN cpo_price - brent_crude_usd * 7.3 < 150 THEN 'MARGINAL'
        ELSE 'COSTLY'
    END AS pogo_zone,
    CASE
        WHEN month_date < DATE '2016-01-01' THEN 'Pre-B20'
        WHEN month_date < DATE '2020-01-01' THEN 'B20'
        WHEN month_date < DATE '2023-02-01' THEN 'B30'
        WHEN month_date < DATE '2024-10-01' THEN 'B35'
        ELSE 'B40'
    END AS active_mandate
FROM stg_supply JOIN stg_prices USING (market_id, month_date)
