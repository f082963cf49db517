-- uses: all_spreads
SELECT market_id, column_name, label_text, count(*) AS month_count,
    count(*) / sum(count(*)) OVER labels * 100 AS share_pct,
    row_number() OVER (labels ORDER BY count(*) DESC, label_text)::INTEGER AS frequency_rank
FROM all_spreads UNPIVOT (label_text FOR column_name IN (pogo_zone, price_cycle_position, substitution_risk))
GROUP BY market_id, column_name, label_text
WINDOW labels AS (PARTITION BY market_id, column_name)
