-- uses: usable_estimates
SELECT * FROM usable_estimates
QUALIFY row_number() OVER (
    PARTITION BY country_code, commodity_code, market_year, attribute_id ORDER BY line_id DESC
) = 1
