-- uses: latest_estimates
WITH years AS (
    SELECT country_code, commodity_code, market_year, map_from_entries(list((attribute_id, amount))) AS amounts
    FROM latest_estimates
    GROUP BY ALL
), balances AS (
    SELECT country_code, commodity_code, market_year,
        unnest(['supply', 'domestic', 'distribution']) AS balance_name,
        unnest([amounts[86], amounts[125], amounts[178]]) AS stated_total,
        unnest([
            amounts[20] + amounts[28] + amounts[57],
            amounts[140] + amounts[149] + amounts[161],
            amounts[88] + amounts[125] + amounts[176]
        ]) AS summed_total
    FROM years
)
SELECT *,
    CASE
        WHEN abs(stated_total - summed_total) <= 1 THEN 'balanced'
        WHEN abs(stated_total - summed_total) > 1 THEN 'unbalanced'
        ELSE 'incomplete'
    END AS status
FROM balances
