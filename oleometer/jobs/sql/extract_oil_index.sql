-- uses: scan_index_files
SELECT file_id, line_no, market_id, month_date, oils AS fao_veg_oil_index
FROM scan_index_files JOIN index_files USING (file_id)
WHERE month_date >= DATE '2015-01-01' AND oils IS NOT NULL
