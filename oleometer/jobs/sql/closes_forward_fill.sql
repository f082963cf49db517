-- uses: closes
SELECT * EXCLUDE (given),
    (list_count([usd_myr, usd_idr, usd_inr, usd_cny, brent_crude_usd, soybean_futures_usd]) - given)::INTEGER
        AS filled_count
FROM (
    SELECT venue_id, quote_date,
        last_value(COLUMNS(* EXCLUDE (venue_id, quote_date)) IGNORE NULLS)
            OVER (PARTITION BY venue_id ORDER BY quote_date),
        list_count([usd_myr, usd_idr, usd_inr, usd_cny, brent_crude_usd, soybean_futures_usd]) AS given
    FROM closes
)
