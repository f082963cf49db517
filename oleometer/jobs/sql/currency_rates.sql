-- uses: closes
WITH means AS (
    SELECT venue_id, date_trunc('month', quote_date)::DATE AS month_date,
        avg(1 / nullif(usd_myr, 0)) AS usd_myr, avg(1 / nullif(usd_idr, 0)) AS usd_idr,
        avg(1 / nullif(usd_inr, 0)) AS usd_inr, avg(1 / nullif(usd_cny, 0)) AS usd_cny
    FROM closes
    GROUP BY ALL
), calendar AS (
    SELECT venue_id, unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE AS month_date
    FROM means
    GROUP BY venue_id
), base AS (
    SELECT venue_id, nullif(usd_myr, 0) AS base_myr, nullif(usd_idr, 0) AS base_idr
    FROM means
    WHERE month_date = DATE '2015-01-01'
)
SELECT venue_id, month_date, usd_myr, usd_idr, usd_inr, usd_cny,
    round_even(usd_myr / base_myr * 100 * 10000, 0) / 10000 AS myr_indexed,
    round_even(usd_idr / base_idr * 100 * 10000, 0) / 10000 AS idr_indexed
FROM calendar LEFT JOIN means USING (venue_id, month_date) LEFT JOIN base USING (venue_id)
