-- uses: supply_years
SELECT p.market_id, month_date,
    last_value(market_year IGNORE NULLS) OVER so_far AS market_year,
    last_value(production_1000mt IGNORE NULLS) OVER so_far AS production_1000mt,
    last_value(industrial_consumption_1000mt IGNORE NULLS) OVER so_far AS industrial_consumption_1000mt,
    last_value(exports_1000mt IGNORE NULLS) OVER so_far AS exports_1000mt,
    last_value(ending_stocks_1000mt IGNORE NULLS) OVER so_far AS ending_stocks_1000mt,
    last_value(biodiesel_share_pct IGNORE NULLS) OVER so_far AS biodiesel_share_pct
FROM raw_prices p
LEFT JOIN supply_years s ON s.market_id = p.market_id AND make_date(market_year, 10, 1) = month_date
WINDOW so_far AS (PARTITION BY p.market_id ORDER BY month_date)
