-- Each palm oil price against the market's last 36.
-- uses: prices
SELECT *,
    CASE
        WHEN cpo_zscore IS NULL THEN 'INSUFFICIENT DATA'
        WHEN cpo_zscore > 1 THEN 'EXPENSIVE'
        WHEN cpo_zscore < -1 THEN 'CHEAP'
        ELSE 'FAIR'
    END AS price_cycle_position
FROM (
    SELECT market_id, month_date,
        CASE WHEN count(cpo_price) OVER recent = 36 AND min(cpo_price) OVER recent < max(cpo_price) OVER recent THEN
            round_even((cpo_price - avg(cpo_price) OVER recent) / stddev_samp(cpo_price) OVER recent * 10000, 0) / 10000
        END AS cpo_zscore
    FROM prices
    WINDOW recent AS (PARTITION BY market_id ORDER BY month_date ROWS 35 PRECEDING)
)
