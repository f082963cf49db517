-- The stored supply, with null for NaN and infinities, and with the biodiesel share.
SELECT *, round_even(industrial_consumption_1000mt / nullif(production_1000mt, 0) * 100 * 100, 0) / 100
    AS biodiesel_share_pct
FROM (
    SELECT market_id, market_year,
        CASE WHEN isfinite(production_1000mt) THEN production_1000mt END AS production_1000mt,
        CASE WHEN isfinite(industrial_consumption_1000mt) THEN industrial_consumption_1000mt END
            AS industrial_consumption_1000mt,
        CASE WHEN isfinite(exports_1000mt) THEN exports_1000mt END AS exports_1000mt,
        CASE WHEN isfinite(ending_stocks_1000mt) THEN ending_stocks_1000mt END AS ending_stocks_1000mt
    FROM raw_supply
)
