-- uses: monthly_labels
SELECT column_name, earlier.label_text AS from_label, later.label_text AS to_label, count(*) AS month_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name, earlier.label_text) * 100 AS share_pct
FROM (SELECT * REPLACE ((month_date + INTERVAL 1 MONTH)::DATE AS month_date) FROM monthly_labels) earlier
JOIN monthly_labels later USING (market_id, month_date, column_name)
GROUP BY column_name, earlier.label_text, later.label_text
