-- uses: all_spreads
WITH notes AS (
    SELECT market_id, generate_subscripts(spot_checks, 1)::INTEGER AS check_no, unnest(spot_checks) AS note FROM markets
), cells AS (
    SELECT market_id, month_date, measure, actual
    FROM all_spreads UNPIVOT INCLUDE NULLS (actual FOR measure IN (
        cpo_price, soyoil_price, sunflower_price, rapeseed_price, brent_crude_usd, usd_myr, usd_idr, usd_inr, usd_cny,
        myr_indexed, idr_indexed, pogo_spread, cpo_zscore, cpo_vs_soy_spread, cpo_vs_sunflower_spread,
        cpo_vs_rapeseed_spread, industrial_consumption_1000mt, exports_1000mt, biodiesel_share_pct, fao_veg_oil_index
    ))
)
SELECT n.market_id, check_no, note.month_date AS month_date, note.measure AS measure,
    CASE WHEN isfinite(note.noted) THEN note.noted END AS noted, actual, abs(actual - noted) AS delta,
    CASE
        WHEN p.market_id IS NULL THEN 'no_month'
        WHEN c.market_id IS NULL THEN 'no_measure'
        WHEN delta <= 1 THEN 'ok'
        ELSE 'mismatch'
    END AS status
FROM notes n
LEFT JOIN raw_prices p ON p.market_id = n.market_id AND p.month_date = note.month_date
LEFT JOIN cells c ON c.market_id = n.market_id AND c.month_date = note.month_date AND c.measure = note.measure
