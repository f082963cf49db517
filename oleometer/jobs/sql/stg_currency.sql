-- uses: currency_rates
SELECT venue_id, month_date,
    printf('%.15g', usd_myr)::DECIMAL(10, 4) AS usd_myr,
    printf('%.15g', usd_idr)::DECIMAL(12, 2) AS usd_idr,
    printf('%.15g', usd_inr)::DECIMAL(10, 4) AS usd_inr,
    printf('%.15g', usd_cny)::DECIMAL(10, 4) AS usd_cny,
    printf('%.15g', myr_indexed)::DECIMAL(10, 4) AS myr_indexed,
    printf('%.15g', idr_indexed)::DECIMAL(10, 4) AS idr_indexed
FROM currency_rates
