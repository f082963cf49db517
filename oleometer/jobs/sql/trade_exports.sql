-- uses: stream_trade_exports, area_entries
SELECT reporter_code, partner_code, trade_year,
    (SELECT min(area_name) FROM area_entries WHERE list_name = 'partners' AND area_code = partner_code) AS destination,
    export_qty_tonnes, export_value_usd, is_reliable
FROM stream_trade_exports
WHERE cmd_code = '1511'
