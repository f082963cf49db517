-- The four labels of each market and month, one per row.
-- uses: mart_summary
SELECT market_id, month_date, cpo_price, column_name, label_text
FROM mart_summary
UNPIVOT (label_text FOR column_name IN (pogo_zone, price_cycle_position, substitution_risk, overall_signal))
