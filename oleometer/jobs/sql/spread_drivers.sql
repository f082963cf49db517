-- uses: gas_oil_months
SELECT later.market_id, later.month_date, later.cpo_price - earlier.cpo_price AS cpo_change,
    later.gasoil - earlier.gasoil AS gasoil_change, cpo_change - gasoil_change AS pogo_change,
    CASE sign(abs(cpo_change) - abs(gasoil_change)) WHEN 1 THEN 'PALM' WHEN -1 THEN 'ENERGY' ELSE 'EVEN' END AS driver
FROM gas_oil_months later
JOIN gas_oil_months earlier
    ON earlier.market_id = later.market_id AND earlier.month_date + INTERVAL 1 MONTH = later.month_date
