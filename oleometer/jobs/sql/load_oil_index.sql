-- uses: extract_oil_index
SELECT * FROM (
    SELECT market_id, month_date,
        CASE WHEN isfinite(fao_veg_oil_index) THEN fao_veg_oil_index END AS fao_veg_oil_index, NULL::BIGINT AS file_id
    FROM raw_index
    UNION ALL
    SELECT market_id, month_date, fao_veg_oil_index, file_id
    FROM extract_oil_index
    WHERE file_id NOT IN (SELECT file_id FROM extract_oil_index GROUP BY file_id, month_date HAVING count(*) > 1)
)
QUALIFY row_number() OVER (PARTITION BY market_id, month_date ORDER BY file_id DESC NULLS LAST) = 1
