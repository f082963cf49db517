-- uses: mart_summary
SELECT market_id, row_number() OVER (PARTITION BY market_id ORDER BY month_date DESC)::INTEGER AS recency,
    market_name, month_date, cpo_price, brent_crude_usd, pogo_spread, pogo_zone, cpo_zscore, price_cycle_position,
    cpo_vs_soy_spread, substitution_risk, active_mandate, overall_signal
FROM mart_summary LEFT JOIN markets USING (market_id)
QUALIFY recency <= 12
