-- uses: all_spreads
SELECT market_id, month_date,
    (cpo_vs_soy_spread < -50 AND pogo_spread > 0) IS TRUE AS both_supports,
    (idr_indexed > myr_indexed) IS TRUE AS idr_weaker,
    (pogo_spread > 150) IS TRUE AS heavy_subsidy,
    (pogo_spread < 0) IS TRUE AS self_funding,
    (cpo_vs_soy_spread > -50) IS TRUE AS switching_likely
FROM all_spreads
