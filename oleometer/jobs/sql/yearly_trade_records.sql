-- The trade records whose period is a year, with the commodity code of their request.
-- uses: scan_trade_records
SELECT records.* REPLACE (trade_responses.cmd_code AS cmd_code), try_cast(period_text AS INTEGER) AS trade_year
FROM scan_trade_records records JOIN trade_responses USING (response_id)
WHERE regexp_full_match(period_text, '[0-9]{4}')
