-- uses: current_closes
SELECT *, round_even((close_price - rolling_mean) / nullif(rolling_std, 0) * 10000, 0) / 10000 AS zscore,
    CASE
        WHEN zscore IS NULL THEN 'INSUFFICIENT DATA'
        WHEN zscore > 1 THEN 'EXPENSIVE'
        WHEN zscore < -1 THEN 'CHEAP'
        ELSE 'FAIR'
    END AS cycle_position
FROM (
    SELECT venue_id, ticker, quote_date, close_price,
        CASE WHEN count(*) OVER recent = 36 THEN avg(close_price) OVER recent END AS rolling_mean,
        CASE
            WHEN count(*) OVER recent < 36 THEN NULL
            WHEN min(close_price) OVER recent = max(close_price) OVER recent THEN 0
            ELSE stddev_samp(close_price) OVER recent
        END AS rolling_std
    FROM current_closes
    WINDOW recent AS (PARTITION BY venue_id, ticker ORDER BY quote_date ROWS 35 PRECEDING)
)
