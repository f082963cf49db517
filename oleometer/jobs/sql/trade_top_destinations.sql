-- uses: trade_exports
SELECT reporter_code, trade_year,
    row_number() OVER (exporter_year ORDER BY export_qty_tonnes DESC, partner_code)::INTEGER AS buyer_rank,
    partner_code, destination, export_qty_tonnes,
    export_qty_tonnes / sum(export_qty_tonnes) OVER exporter_year * 100 AS share_pct,
    CASE WHEN is_reliable THEN export_qty_tonnes / 1000000 END AS reliable_mmt
FROM trade_exports
WHERE export_qty_tonnes > 0
WINDOW exporter_year AS (PARTITION BY reporter_code, trade_year)
QUALIFY buyer_rank <= 3
