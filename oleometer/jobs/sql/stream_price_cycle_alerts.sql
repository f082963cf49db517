-- uses: price_scores
SELECT market_id, month_date,
    lag(price_cycle_position) OVER (PARTITION BY market_id ORDER BY month_date) AS old_position,
    price_cycle_position AS new_position, cpo_zscore
FROM price_scores
WHERE cpo_zscore IS NOT NULL
QUALIFY old_position <> new_position
