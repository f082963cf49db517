-- uses: all_spreads
SELECT market_id, signal_name,
    min(reading) AS low_value, first(month_date ORDER BY reading, month_date) AS low_month,
    max(reading) AS high_value, first(month_date ORDER BY reading DESC, month_date) AS high_month,
    arg_max(reading, month_date) AS latest_value, max(month_date) AS latest_month,
    latest_value IN (low_value, high_value) AS at_record
FROM (SELECT *, round(idr_indexed - myr_indexed, 4) AS currency_gap FROM all_spreads)
UNPIVOT (reading FOR signal_name IN (pogo_spread, cpo_zscore, cpo_vs_soy_spread, currency_gap))
GROUP BY market_id, signal_name
