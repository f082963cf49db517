-- uses: commodity_prices, currency_rates, monthly_supply, price_scores, substitution_spreads
SELECT market_id, month_date, cpo_price, soyoil_price, sunflower_price, rapeseed_price, brent_crude_usd,
    usd_myr, usd_idr, usd_inr, usd_cny, myr_indexed, idr_indexed,
    cpo_price - brent_crude_usd * 7.3::DOUBLE AS pogo_spread,
    CASE
        WHEN pogo_spread IS NULL THEN 'UNKNOWN'
        WHEN pogo_spread < 0 THEN 'PROFITABLE'
        WHEN pogo_spread < 150 THEN 'MARGINAL'
        ELSE 'COSTLY'
    END AS pogo_zone,
    cpo_zscore, price_cycle_position, cpo_vs_soy_spread, cpo_vs_sunflower_spread, cpo_vs_rapeseed_spread,
    CASE
        WHEN cpo_vs_soy_spread IS NULL THEN 'UNKNOWN'
        WHEN cpo_vs_soy_spread > -50 THEN 'HIGH'
        WHEN cpo_vs_soy_spread > -100 THEN 'MODERATE'
        ELSE 'LOW'
    END AS substitution_risk,
    industrial_consumption_1000mt, exports_1000mt, biodiesel_share_pct,
    CASE WHEN isfinite(fao_veg_oil_index) THEN fao_veg_oil_index END AS fao_veg_oil_index
FROM commodity_prices
JOIN price_scores USING (market_id, month_date)
JOIN substitution_spreads USING (market_id, month_date)
LEFT JOIN markets USING (market_id)
LEFT JOIN currency_rates USING (venue_id, month_date)
LEFT JOIN monthly_supply USING (market_id, month_date)
LEFT JOIN raw_index USING (market_id, month_date)
