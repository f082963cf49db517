WITH keys (table_name, whole, copies, measures) AS (
    SELECT 'quote_feed', venue_id IS NOT NULL AND ticker IS NOT NULL AND quote_date IS NOT NULL,
        count(*), count(DISTINCT close_price) FILTER (isfinite(close_price))
    FROM quote_feed
    GROUP BY venue_id, ticker, quote_date
    UNION ALL
    SELECT 'supply_estimates',
        country_code IS NOT NULL AND commodity_code IS NOT NULL
            AND market_year IS NOT NULL AND attribute_id IS NOT NULL,
        count(*), count(DISTINCT amount) FILTER (isfinite(amount))
    FROM supply_estimates
    GROUP BY country_code, commodity_code, market_year, attribute_id
)
SELECT table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (NOT whole), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (whole) AS distinct_keys,
    count(*) FILTER (whole AND copies > 1) AS repeated_keys,
    count(*) FILTER (whole AND measures > 1) AS conflicting_keys,
    coalesce(max(copies) FILTER (whole), 0) AS most_rows_per_key,
    repeated_keys = 0 AS passed
FROM (VALUES ('quote_feed'), ('supply_estimates')) feeds (table_name) LEFT JOIN keys USING (table_name)
GROUP BY table_name
