-- uses: yearly_trade_records
SELECT reporter_code, partner_code, cmd_code, trade_year, qty_kg / 1000 AS export_qty_tonnes,
    fob_value AS export_value_usd, coalesce(qty_kg / 1000 >= 500000, false) AS is_reliable, response_id
FROM yearly_trade_records
WHERE flow_code = 'X'
QUALIFY row_number() OVER (
    PARTITION BY reporter_code, partner_code, cmd_code, trade_year
    ORDER BY qty_kg DESC NULLS LAST, fob_value DESC NULLS LAST, response_id
) = 1
