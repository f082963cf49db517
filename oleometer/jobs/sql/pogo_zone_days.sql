WITH days AS (
    SELECT p.market_id, month_date, quote_date, cpo_price - brent_crude_usd * 7.3::DOUBLE AS spread,
        CASE WHEN spread < 0 THEN 'PROFITABLE' WHEN spread < 150 THEN 'MARGINAL' ELSE 'COSTLY' END AS day_zone
    FROM raw_prices p
    JOIN markets m ON m.market_id = p.market_id
    JOIN raw_closes c ON c.venue_id = m.venue_id AND date_trunc('month', quote_date) = month_date
    WHERE isfinite(cpo_price) AND isfinite(brent_crude_usd)
)
SELECT market_id, month_date, count(*) FILTER (day_zone = 'PROFITABLE') AS profitable_days,
    count(*) FILTER (day_zone = 'MARGINAL') AS marginal_days, count(*) FILTER (day_zone = 'COSTLY') AS costly_days,
    min(spread) AS min_spread, max(spread) AS max_spread, arg_max(day_zone, quote_date) AS month_end_zone
FROM days
GROUP BY ALL
