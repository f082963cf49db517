-- uses: scan_trade_records
SELECT response_id, period_text, len(quantities) AS record_count, quantities[1] AS largest_kg,
    list_sum(quantities[2:]) AS others_kg,
    CASE
        WHEN quantities[1] = quantities[-1] THEN 'duplicates'
        WHEN abs(largest_kg - others_kg) <= 1000 THEN 'total_with_subrecords'
        ELSE 'unexplained'
    END AS pattern_name
FROM (
    SELECT response_id, period_text, list(qty_kg ORDER BY qty_kg DESC) AS quantities
    FROM scan_trade_records
    WHERE qty_kg IS NOT NULL AND period_text IS NOT NULL
    GROUP BY ALL
)
WHERE len(quantities) > 1
