-- uses: supply_years
WITH years AS (
    SELECT * EXCLUDE (market_year), make_date(market_year, 10, 1) AS month_date FROM supply_years
), calendar AS (
    SELECT market_id, unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE AS month_date
    FROM years
    GROUP BY market_id
)
SELECT calendar.*, years.* EXCLUDE (market_id, month_date) FROM calendar ASOF JOIN years USING (market_id, month_date)
