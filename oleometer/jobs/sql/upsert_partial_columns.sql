-- uses: closes
WITH batch AS (
    SELECT venue_id, quote_date, CASE WHEN isfinite(close_price) THEN close_price END AS crude
    FROM quote_feed
    WHERE ticker = 'BZ=F' AND quote_date >= DATE '2015-01-01'
    QUALIFY row_number() OVER (PARTITION BY venue_id, quote_date ORDER BY fetch_id DESC) = 1
)
SELECT coalesce(s.venue_id, b.venue_id) AS venue_id, coalesce(s.quote_date, b.quote_date) AS quote_date,
    usd_myr, usd_idr, usd_inr, usd_cny,
    CASE WHEN b.venue_id IS NULL THEN brent_crude_usd ELSE crude END AS brent_crude_usd,
    soybean_futures_usd,
    CASE WHEN b.venue_id IS NULL THEN 'kept' WHEN s.venue_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM closes s FULL JOIN batch b ON s.venue_id = b.venue_id AND s.quote_date = b.quote_date
