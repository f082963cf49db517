-- uses: stg_prices, all_spreads
SELECT stg_prices.* EXCLUDE (brent_crude_usd, soybean_futures_usd),
    cpo_vs_soy_spread, cpo_vs_sunflower_spread, cpo_vs_rapeseed_spread, substitution_risk, pogo_spread, pogo_zone,
    printf('%.15g', (cpo_vs_soy_spread + cpo_vs_sunflower_spread + cpo_vs_rapeseed_spread) / 3)::DECIMAL(12, 2)
        AS avg_substitute_spread
FROM stg_prices JOIN all_spreads USING (market_id, month_date)
