-- uses: substitution_spreads
WITH pairs AS (
    SELECT later.market_id, earlier.cpo_vs_soy_spread AS x, later.cpo_vs_soy_spread AS y
    FROM substitution_spreads later
    JOIN substitution_spreads earlier
        ON earlier.market_id = later.market_id AND earlier.month_date + INTERVAL 1 MONTH = later.month_date
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT market_id, count(*) AS pair_count,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS persistence,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN persistence > 0 AND persistence < 1 THEN intercept / (1 - persistence) END AS normal_spread,
    CASE WHEN persistence > 0 AND persistence < 1 THEN ln(0.5) / ln(persistence) END AS half_life_months
FROM pairs
GROUP BY market_id
HAVING count(*) >= 36
