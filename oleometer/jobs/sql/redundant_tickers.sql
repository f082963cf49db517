-- uses: current_closes
SELECT venue_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS day_count,
    CASE WHEN min(a.close_price) < max(a.close_price) AND min(b.close_price) < max(b.close_price)
        THEN corr(a.close_price, b.close_price)
    END AS correlation,
    coalesce(correlation > 0.9, false) AS is_redundant
FROM current_closes a JOIN current_closes b USING (venue_id, quote_date)
WHERE a.ticker < b.ticker
GROUP BY venue_id, a.ticker, b.ticker
HAVING count(*) >= 36
