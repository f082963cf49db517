-- uses: all_spreads, mart_policy_tracker, stg_currency
WITH policy AS (
    SELECT market_id, month_date, market_year, biodiesel_allocation_mmt, exports_mmt, biodiesel_share_pct,
        active_mandate
    FROM mart_policy_tracker
), scored AS (
    SELECT *,
        (pogo_zone = 'PROFITABLE')::INTEGER + (substitution_risk = 'LOW')::INTEGER AS tailwinds,
        (pogo_zone = 'COSTLY')::INTEGER + (substitution_risk = 'HIGH')::INTEGER AS headwinds
    FROM all_spreads
)
SELECT policy.*, cpo_price, brent_crude_usd, pogo_spread, pogo_zone, cpo_zscore, price_cycle_position,
    fao_veg_oil_index, rates.usd_myr, rates.usd_idr, rates.myr_indexed, rates.idr_indexed,
    soyoil_price, sunflower_price, rapeseed_price,
    cpo_vs_soy_spread, cpo_vs_sunflower_spread, cpo_vs_rapeseed_spread, substitution_risk,
    CASE
        WHEN tailwinds = 2 THEN 'STRONG TAILWIND'
        WHEN headwinds = 2 THEN 'STRONG HEADWIND'
        WHEN tailwinds = 1 THEN 'MODERATE TAILWIND'
        WHEN headwinds = 1 THEN 'MODERATE HEADWIND'
        ELSE 'NEUTRAL'
    END AS overall_signal
FROM policy
JOIN scored USING (market_id, month_date)
LEFT JOIN markets USING (market_id)
LEFT JOIN stg_currency rates USING (venue_id, month_date)
