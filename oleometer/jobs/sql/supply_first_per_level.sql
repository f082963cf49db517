-- uses: supply_upsample_monthly
SELECT * FROM supply_upsample_monthly
QUALIFY row_number() OVER (PARTITION BY market_id, production_1000mt ORDER BY month_date) = 1
