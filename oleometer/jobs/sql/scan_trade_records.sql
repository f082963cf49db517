WITH parsed AS (
    SELECT *, from_json(CASE WHEN json_valid(response_text) THEN response_text END, '{"data": [{
        "period": "VARCHAR", "cmdCode": "VARCHAR", "classificationCode": "VARCHAR", "qty": "DOUBLE", "altQty": "DOUBLE",
        "fobvalue": "DOUBLE", "cifvalue": "DOUBLE", "isReported": "BOOLEAN", "isAggregate": "BOOLEAN"
    }]}').data AS records
    FROM trade_responses
)
SELECT response_id, record_no, reporter_code, partner_code, flow_code,
    record.period AS period_text, record.cmdCode AS cmd_code, record.classificationCode AS classification_code,
    CASE WHEN isfinite(record.qty) THEN record.qty END AS qty_kg,
    CASE WHEN isfinite(record.altQty) THEN record.altQty END AS alt_qty,
    CASE WHEN isfinite(record.fobvalue) THEN record.fobvalue END AS fob_value,
    CASE WHEN isfinite(record.cifvalue) THEN record.cifvalue END AS cif_value,
    record.isReported AS is_reported, record.isAggregate AS is_aggregate
FROM (SELECT *, generate_subscripts(records, 1)::INTEGER AS record_no, unnest(records) AS record FROM parsed)
WHERE record IS NOT NULL
