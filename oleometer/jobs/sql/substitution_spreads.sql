-- uses: prices
SELECT market_id, month_date,
    round_even((cpo_price - soyoil_price) * 10000, 0) / 10000 AS cpo_vs_soy_spread,
    round_even((cpo_price - sunflower_price) * 10000, 0) / 10000 AS cpo_vs_sunflower_spread,
    round_even((cpo_price - rapeseed_price) * 10000, 0) / 10000 AS cpo_vs_rapeseed_spread
FROM prices
