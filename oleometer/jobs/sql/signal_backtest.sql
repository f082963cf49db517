-- uses: monthly_labels, prices
SELECT column_name, label_text, horizon_months, count(*) AS month_count,
    avg(later.cpo_price / earlier.cpo_price * 100 - 100) AS mean_change_pct,
    avg((later.cpo_price > earlier.cpo_price)::INTEGER) * 100 AS rising_pct
FROM (SELECT *, unnest([1, 3, 6, 12]) AS horizon_months FROM monthly_labels) earlier
JOIN prices later
    ON later.market_id = earlier.market_id AND later.month_date = earlier.month_date + to_months(horizon_months)
WHERE earlier.cpo_price > 0 AND later.cpo_price > 0
GROUP BY column_name, label_text, horizon_months
