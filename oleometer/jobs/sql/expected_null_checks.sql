-- uses: monthly_supply, all_spreads
SELECT market_id, table_name, column_name, count(*) - count(cell) AS null_count,
    CASE WHEN column_name = 'cpo_zscore' THEN 35 ELSE 9 END::BIGINT AS expected_nulls,
    null_count = expected_nulls AS passed
FROM (
    SELECT market_id, 'monthly_supply' AS table_name, column_name, cell
    FROM monthly_supply UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        production_1000mt, industrial_consumption_1000mt, exports_1000mt, ending_stocks_1000mt, biodiesel_share_pct
    ))
    UNION ALL
    SELECT market_id, 'all_spreads', column_name, cell
    FROM all_spreads UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        cpo_zscore, industrial_consumption_1000mt, exports_1000mt, biodiesel_share_pct
    ))
)
GROUP BY market_id, table_name, column_name
