-- uses: usable_estimates
SELECT country_code, commodity_code, market_year, attribute_id, count(*) AS estimate_count,
    count(*) FILTER (amount <> amount_before) AS change_count,
    arg_min(amount, line_id) AS first_amount, arg_max(amount, line_id) AS last_amount,
    (last_amount - first_amount) / nullif(abs(first_amount), 0) * 100 AS revision_pct
FROM (
    SELECT *, lag(amount) OVER (
        PARTITION BY country_code, commodity_code, market_year, attribute_id ORDER BY line_id
    ) AS amount_before
    FROM usable_estimates
)
GROUP BY country_code, commodity_code, market_year, attribute_id
