-- uses: all_spreads, mart_policy_tracker
WITH months AS (
    SELECT market_id, month_date, industrial_consumption_1000mt * 1000 / 12 AS tonnes,
        tonnes * CASE WHEN all_spreads.pogo_spread < 0 THEN 0 ELSE all_spreads.pogo_spread END AS subsidy,
        coalesce(try_cast(active_mandate[2:] AS INTEGER), 15) AS blend
    FROM all_spreads JOIN mart_policy_tracker USING (market_id, month_date)
)
SELECT market_id, year(month_date)::INTEGER AS calendar_year, count(*) AS month_count, sum(tonnes) AS blended_tonnes,
    sum(subsidy) AS subsidy_usd, sum(subsidy * 50 / blend) AS next_mandate_subsidy_usd
FROM months
WHERE subsidy IS NOT NULL
GROUP BY ALL
