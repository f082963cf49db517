-- uses: area_entries
SELECT *, (
    SELECT count(*) FROM trade_responses
    WHERE area_code = CASE list_name WHEN 'reporters' THEN reporter_code ELSE partner_code END
) AS response_count
FROM (SELECT DISTINCT * FROM area_entries WHERE regexp_matches(area_name, 'Velmora|Tessany|Quorin', 'i'))
