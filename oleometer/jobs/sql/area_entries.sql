SELECT list_name,
    CASE list_name WHEN 'reporters' THEN entry.reporterCode WHEN 'partners' THEN entry.PartnerCode END AS area_code,
    CASE list_name WHEN 'reporters' THEN entry.reporterDesc WHEN 'partners' THEN entry.PartnerDesc END AS area_name
FROM (
    SELECT list_name, unnest(from_json(CASE WHEN json_valid(list_text) THEN list_text END, '{"results": [{
        "reporterCode": "INTEGER", "reporterDesc": "VARCHAR", "PartnerCode": "INTEGER", "PartnerDesc": "VARCHAR"
    }]}').results) AS entry
    FROM area_lists
)
WHERE area_code IS NOT NULL
