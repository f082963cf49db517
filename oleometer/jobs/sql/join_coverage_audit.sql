WITH sources (market_id, source_name, month_date) AS (
    SELECT market_id, 'closes', date_trunc('month', quote_date)::DATE FROM markets JOIN raw_closes USING (venue_id)
    UNION SELECT market_id, 'index', month_date FROM raw_index
    UNION SELECT market_id, 'supply', (make_date(market_year, 10, 1) + to_months(unnest(range(12))::INTEGER))::DATE
    FROM raw_supply
), counted AS (
    SELECT market_id, source_name, count(*) AS months, count(raw_prices.market_id) AS matches
    FROM sources LEFT JOIN raw_prices USING (market_id, month_date)
    GROUP BY ALL
), spines AS (
    SELECT market_id, unnest(['closes', 'index', 'supply']) AS source_name, count(*) AS spine_months
    FROM raw_prices
    GROUP BY market_id
)
SELECT spines.*, coalesce(months, 0) AS source_months, coalesce(matches, 0) AS matched_months,
    spine_months - matched_months AS uncovered_months, source_months - matched_months AS lost_months
FROM spines LEFT JOIN counted USING (market_id, source_name)
