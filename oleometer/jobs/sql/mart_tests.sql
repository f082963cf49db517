-- uses: mart_policy_tracker, mart_demand_signal, mart_substitution, mart_summary
WITH marts AS MATERIALIZED (
    SELECT 'mart_policy_tracker' AS table_name, market_id, month_date, pogo_zone, active_mandate
    FROM mart_policy_tracker
    UNION ALL BY NAME
    SELECT 'mart_demand_signal' AS table_name, market_id, month_date, cpo_price, pogo_zone, price_cycle_position
    FROM mart_demand_signal
    UNION ALL BY NAME
    SELECT 'mart_substitution' AS table_name, market_id, month_date, cpo_price, substitution_risk FROM mart_substitution
    UNION ALL BY NAME
    SELECT 'mart_summary' AS table_name, market_id, month_date, cpo_price, pogo_zone, price_cycle_position,
        substitution_risk, overall_signal
    FROM mart_summary
), cells AS (
    SELECT *
    FROM (SELECT * REPLACE (month_date::VARCHAR AS month_date, cpo_price::VARCHAR AS cpo_price) FROM marts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        month_date, cpo_price, pogo_zone, active_mandate, price_cycle_position, substitution_risk, overall_signal
    ))
), tested (table_name, column_name) AS (
    SELECT 'mart_policy_tracker', unnest(['month_date', 'pogo_zone', 'active_mandate'])
    UNION ALL SELECT 'mart_demand_signal', unnest(['month_date', 'cpo_price', 'price_cycle_position', 'pogo_zone'])
    UNION ALL SELECT 'mart_substitution', unnest(['month_date', 'cpo_price', 'substitution_risk'])
    UNION ALL SELECT 'mart_summary', unnest([
        'month_date', 'cpo_price', 'overall_signal', 'pogo_zone', 'substitution_risk', 'price_cycle_position'
    ])
), accepted (column_name, labels) AS (
    VALUES
        ('pogo_zone', ['PROFITABLE', 'MARGINAL', 'COSTLY']),
        ('active_mandate', ['Pre-B20', 'B20', 'B30', 'B35', 'B40']),
        ('price_cycle_position', ['EXPENSIVE', 'FAIR', 'CHEAP', 'INSUFFICIENT DATA']),
        ('substitution_risk', ['HIGH', 'MODERATE', 'LOW', 'UNKNOWN']),
        ('overall_signal', ['STRONG TAILWIND', 'MODERATE TAILWIND', 'NEUTRAL', 'MODERATE HEADWIND', 'STRONG HEADWIND'])
), results (table_name, column_name, check_name, failures, severity) AS (
    SELECT table_name, column_name, 'unique', count(market_id), 'error'
    FROM tested
    LEFT JOIN (SELECT table_name, market_id, month_date FROM marts GROUP BY ALL HAVING count(*) > 1) USING (table_name)
    WHERE column_name = 'month_date'
    GROUP BY table_name, column_name
    UNION ALL
    SELECT table_name, column_name, 'not_null', count(market_id) - count(cell), 'error'
    FROM tested LEFT JOIN cells USING (table_name, column_name)
    GROUP BY table_name, column_name
    UNION ALL
    SELECT table_name, column_name, 'accepted_values',
        count(DISTINCT cell) FILTER (NOT list_contains(labels, cell)), 'warn'
    FROM tested JOIN accepted USING (column_name) LEFT JOIN cells USING (table_name, column_name)
    GROUP BY table_name, column_name
)
SELECT *, failures = 0 AS passed FROM results
