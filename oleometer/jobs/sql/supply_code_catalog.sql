SELECT *, count(*) AS line_count, description ILIKE '%palm%' AS mentions_palm
FROM (
    SELECT 'commodity', commodity_code::VARCHAR, coalesce(commodity_description, '') FROM supply_estimates
    UNION ALL SELECT 'country', country_code, coalesce(country_name, '') FROM supply_estimates
    UNION ALL SELECT 'attribute', attribute_id::VARCHAR, coalesce(attribute_description, '') FROM supply_estimates
) entries (code_kind, code_text, description)
WHERE code_text IS NOT NULL
GROUP BY code_kind, code_text, description
