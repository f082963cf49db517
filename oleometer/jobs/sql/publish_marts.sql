-- uses: stg_prices, stg_currency, stg_supply, mart_policy_tracker, mart_demand_signal, mart_substitution, mart_summary
SELECT * FROM (
    SELECT 'stg_prices', 'clean', 'view', count(*), 8, min(month_date), max(month_date) FROM stg_prices
    UNION ALL
    SELECT 'stg_currency', 'clean', 'view', count(*), 8, min(month_date), max(month_date) FROM stg_currency
    UNION ALL
    SELECT 'stg_supply', 'clean', 'view', count(*), 8, min(month_date), max(month_date) FROM stg_supply
    UNION ALL
    SELECT 'mart_policy_tracker', 'mart', 'table', count(*), 13, min(month_date), max(month_date)
    FROM mart_policy_tracker
    UNION ALL
    SELECT 'mart_demand_signal', 'mart', 'table', count(*), 14, min(month_date), max(month_date) FROM mart_demand_signal
    UNION ALL
    SELECT 'mart_substitution', 'mart', 'table', count(*), 13, min(month_date), max(month_date) FROM mart_substitution
    UNION ALL
    SELECT 'mart_summary', 'mart', 'table', count(*), 26, min(month_date), max(month_date) FROM mart_summary
) published (object_name, layer, kind, row_count, column_count, first_month, last_month)
