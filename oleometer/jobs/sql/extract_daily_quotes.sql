SELECT fetch_id, venue_id, quote_date,
    max(close_price) FILTER (ticker = 'MYRUSD=X') AS usd_myr,
    max(close_price) FILTER (ticker = 'IDRUSD=X') AS usd_idr,
    max(close_price) FILTER (ticker = 'INRUSD=X') AS usd_inr,
    max(close_price) FILTER (ticker = 'CNYUSD=X') AS usd_cny,
    max(close_price) FILTER (ticker = 'BZ=F') AS brent_crude_usd,
    max(close_price) FILTER (ticker = 'ZS=F') / 100 AS soybean_futures_usd
FROM quote_feed
WHERE quote_date >= DATE '2015-01-01' AND isfinite(close_price)
    AND ticker IN ('MYRUSD=X', 'IDRUSD=X', 'INRUSD=X', 'CNYUSD=X', 'BZ=F', 'ZS=F')
GROUP BY fetch_id, venue_id, quote_date
