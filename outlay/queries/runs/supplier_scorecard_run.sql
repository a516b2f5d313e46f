-- uses: clean_ledger, supplier_scorecard
SELECT round_even(avg(round(100 * spi)), 0) / 100 AS avg_spi,
    round_even(median(round(100 * spi)), 0) / 100 AS median_spi,
    count(*) AS ranked_suppliers,
    count(*) FILTER (performance_tier = 'A') AS tier_a_suppliers,
    count(*) FILTER (performance_tier = 'D') AS tier_d_suppliers,
    (SELECT round_even(avg(1e4 * on_time::INT), 0) / 1e4 FROM clean_ledger) AS avg_otd_rate,
    (SELECT round_even(avg(1e4 * is_defect::INT), 0) / 1e4 FROM clean_ledger) AS avg_defect_rate
FROM supplier_scorecard
WHERE rank_confident
