-- uses: trade_exports
SELECT partner_code, trade_year, count(*) AS supplier_count, sum(export_qty_tonnes) AS total_tonnes,
    first(reporter_code ORDER BY export_qty_tonnes DESC, reporter_code) AS top_supplier_code,
    max(part) * 100 AS top_share_pct, sum(part * part) AS concentration
FROM (
    SELECT *, export_qty_tonnes / sum(export_qty_tonnes) OVER (PARTITION BY partner_code, trade_year) AS part
    FROM trade_exports
    WHERE export_qty_tonnes > 0 AND reporter_code != partner_code
)
GROUP BY partner_code, trade_year
