-- The stored closes, with null for NaN and infinities.
SELECT venue_id, quote_date,
    CASE WHEN isfinite(usd_myr) THEN usd_myr END AS usd_myr,
    CASE WHEN isfinite(usd_idr) THEN usd_idr END AS usd_idr,
    CASE WHEN isfinite(usd_inr) THEN usd_inr END AS usd_inr,
    CASE WHEN isfinite(usd_cny) THEN usd_cny END AS usd_cny,
    CASE WHEN isfinite(brent_crude_usd) THEN brent_crude_usd END AS brent_crude_usd,
    CASE WHEN isfinite(soybean_futures_usd) THEN soybean_futures_usd END AS soybean_futures_usd
FROM raw_closes
