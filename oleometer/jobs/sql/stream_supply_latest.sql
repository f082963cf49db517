-- uses: latest_estimates
SELECT country_code, commodity_code, market_year,
    max(amount) FILTER (attribute_id = 28) AS production_1000mt,
    max(amount) FILTER (attribute_id = 140) AS industrial_consumption_1000mt,
    max(amount) FILTER (attribute_id = 88) AS exports_1000mt,
    max(amount) FILTER (attribute_id = 176) AS ending_stocks_1000mt,
    round_even(industrial_consumption_1000mt / nullif(production_1000mt, 0) * 100 * 100, 0) / 100
        AS biodiesel_share_pct,
    max(line_id) AS last_line_id
FROM latest_estimates
WHERE attribute_id IN (28, 140, 88, 176) AND market_year >= 2015
GROUP BY country_code, commodity_code, market_year
