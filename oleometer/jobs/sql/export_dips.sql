-- uses: annual_supply_table
WITH year_before AS (
    SELECT country_code, commodity_code, market_year + 1 AS market_year,
        exports_1000mt AS exports_before, biodiesel_share_pct AS share_before
    FROM annual_supply_table
), year_after AS (
    SELECT country_code, commodity_code, market_year - 1 AS market_year, exports_1000mt AS exports_after
    FROM annual_supply_table
)
SELECT country_code, commodity_code, market_year, exports_before, exports_1000mt, exports_after, share_before,
    biodiesel_share_pct, exports_after >= exports_before AS recovered
FROM annual_supply_table
JOIN year_before USING (country_code, commodity_code, market_year)
LEFT JOIN year_after USING (country_code, commodity_code, market_year)
WHERE exports_1000mt < exports_before AND biodiesel_share_pct > share_before
