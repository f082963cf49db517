-- uses: monthly_supply
SELECT market_id, month_date, market_year,
    printf('%.15g', production_1000mt)::DECIMAL(10, 2) AS production_1000mt,
    printf('%.15g', industrial_consumption_1000mt)::DECIMAL(10, 2) AS industrial_consumption_1000mt,
    printf('%.15g', exports_1000mt)::DECIMAL(10, 2) AS exports_1000mt,
    printf('%.15g', ending_stocks_1000mt)::DECIMAL(10, 2) AS ending_stocks_1000mt,
    printf('%.15g', biodiesel_share_pct)::DECIMAL(6, 2) AS biodiesel_share_pct
FROM monthly_supply
