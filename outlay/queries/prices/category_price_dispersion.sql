-- uses: benchmark_reference, supplier_item_premium
SELECT category, avg(price_cv) AS mean_price_cv, max(price_cv) AS max_price_cv,
    count(*) AS benchmarkable_groups,
    (
        SELECT sum(price_premium * spend) / nullif(sum(spend), 0)
        FROM supplier_item_premium AS offers
        WHERE offers.category = peers.category
    ) AS weighted_price_premium
FROM benchmark_reference AS peers
WHERE benchmarkable AND category IS NOT NULL
GROUP BY category
