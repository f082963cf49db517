-- uses: stg_prices, stg_currency, all_spreads
SELECT market_id, month_date, p.cpo_price, p.brent_crude_usd,
    round(p.brent_crude_usd * 7.3, 2)::DECIMAL(12, 2) AS gasoil_equiv_usd_per_tonne,
    pogo_spread, pogo_zone, cpo_zscore, price_cycle_position, fao_veg_oil_index,
    rates.usd_myr, rates.usd_idr, rates.myr_indexed, rates.idr_indexed
FROM stg_prices p
JOIN all_spreads USING (market_id, month_date)
LEFT JOIN markets USING (market_id)
LEFT JOIN stg_currency rates USING (venue_id, month_date)
