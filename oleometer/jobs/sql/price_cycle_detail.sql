-- uses: commodity_prices, currency_rates
WITH kept AS (
    SELECT market_id, month_date, cpo_price, soyoil_price, sunflower_price, rapeseed_price,
        usd_inr, usd_cny, usd_idr, usd_myr, soybean_futures_usd, brent_crude_usd,
        brent_crude_usd * 7.3::DOUBLE AS gasoil_usd_per_tonne,
        cpo_price - gasoil_usd_per_tonne AS pogo_spread,
        CASE WHEN pogo_spread < 0 THEN 'PROFITABLE' WHEN pogo_spread < 150 THEN 'MARGINAL' ELSE 'COSTLY' END
            AS pogo_zone,
        CASE WHEN count(cpo_price) OVER recent = 36 THEN avg(cpo_price) OVER recent END AS cpo_rolling_mean,
        CASE
            WHEN count(cpo_price) OVER recent < 36 THEN NULL
            WHEN min(cpo_price) OVER recent = max(cpo_price) OVER recent THEN 0
            ELSE stddev_samp(cpo_price) OVER recent
        END AS cpo_rolling_std
    FROM commodity_prices JOIN markets USING (market_id) JOIN currency_rates USING (venue_id, month_date)
    WINDOW recent AS (PARTITION BY market_id ORDER BY month_date ROWS 35 PRECEDING)
)
SELECT kept.*,
    (kept.cpo_price - kept.cpo_rolling_mean) / nullif(kept.cpo_rolling_std, 0) AS cpo_zscore,
    CASE
        WHEN cpo_zscore IS NULL THEN 'INSUFFICIENT DATA'
        WHEN cpo_zscore > 1 THEN 'EXPENSIVE'
        WHEN cpo_zscore < -1 THEN 'CHEAP'
        ELSE 'FAIR'
    END AS price_cycle_position,
    kept.usd_myr / nullif(base.usd_myr, 0) * 100 AS myr_indexed,
    kept.usd_idr / nullif(base.usd_idr, 0) * 100 AS idr_indexed
FROM kept LEFT JOIN kept base ON base.market_id = kept.market_id AND base.month_date = DATE '2015-01-01'
