-- uses: prices
SELECT row_number() OVER (ORDER BY month_date, cpo_price DESC NULLS LAST, market_id) AS sort_position, * FROM prices
