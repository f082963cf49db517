-- uses: closes
SELECT venue_id, column_name, count(nullif(rate, 0)) AS day_count, avg(1 / nullif(rate, 0)) AS mean_rate,
    CASE column_name WHEN 'usd_myr' THEN 4.3 WHEN 'usd_idr' THEN 14500 WHEN 'usd_inr' THEN 78 ELSE 6.8 END::DOUBLE
        AS expected_rate,
    mean_rate / expected_rate AS ratio, coalesce(mean_rate < 1, false) AS upside_down
FROM closes UNPIVOT INCLUDE NULLS (rate FOR column_name IN (usd_myr, usd_idr, usd_inr, usd_cny))
GROUP BY venue_id, column_name
