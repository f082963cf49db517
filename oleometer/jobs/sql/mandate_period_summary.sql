-- uses: mart_policy_tracker
SELECT market_id, active_mandate, count(*) AS month_count, min(month_date) AS first_month,
    max(month_date) AS last_month, avg(biodiesel_share_pct) AS mean_share_pct, avg(exports_mmt) AS mean_exports_mmt,
    avg(pogo_spread) AS mean_pogo_spread, count(pogo_spread) FILTER (pogo_zone = 'COSTLY') AS costly_months,
    count(*) - count(pogo_spread) AS unpriced_months
FROM mart_policy_tracker
GROUP BY ALL
