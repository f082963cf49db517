-- uses: substitution_spreads
WITH high AS (
    SELECT market_id, month_date, cpo_vs_soy_spread AS spread,
        lag(month_date) OVER (PARTITION BY market_id ORDER BY month_date) + INTERVAL 1 MONTH
            IS DISTINCT FROM month_date AS starts
    FROM substitution_spreads
    WHERE cpo_vs_soy_spread > -50
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY market_id ORDER BY month_date) AS episode FROM high
)
SELECT market_id, min(month_date) AS start_month, max(month_date) AS end_month, count(*)::INTEGER AS month_count,
    max(spread) AS peak_spread, first(month_date ORDER BY spread DESC, month_date) AS peak_month,
    end_month = last_month AS is_ongoing
FROM numbered JOIN (SELECT market_id, max(month_date) AS last_month FROM raw_prices GROUP BY ALL) USING (market_id)
GROUP BY market_id, episode, last_month
