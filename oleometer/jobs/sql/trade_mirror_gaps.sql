-- uses: stream_trade_exports, yearly_trade_records
WITH sent AS (
    SELECT reporter_code AS exporter_code, partner_code AS importer_code, trade_year,
        export_qty_tonnes AS export_tonnes, export_value_usd AS fob_usd, true AS was_sent
    FROM stream_trade_exports
    WHERE cmd_code = '1511'
), received AS (
    SELECT partner_code AS exporter_code, reporter_code AS importer_code, trade_year,
        qty_kg / 1000 AS import_tonnes, cif_value AS cif_usd, true AS was_received
    FROM yearly_trade_records
    WHERE cmd_code = '1511' AND flow_code = 'M'
    QUALIFY row_number() OVER (
        PARTITION BY reporter_code, partner_code, trade_year ORDER BY qty_kg DESC NULLS LAST, cif_value DESC NULLS LAST
    ) = 1
)
SELECT exporter_code, importer_code, trade_year,
    CASE WHEN was_sent AND was_received THEN 'both' WHEN was_sent THEN 'export_only' ELSE 'import_only' END AS sides,
    export_tonnes, import_tonnes, fob_usd, cif_usd,
    import_tonnes / nullif(export_tonnes, 0) AS volume_ratio, cif_usd / nullif(fob_usd, 0) AS value_ratio
FROM sent FULL JOIN received USING (exporter_code, importer_code, trade_year)
