-- uses: supplier_item_premium
SELECT supplier_id, supplier_name,
    sum(spend) AS benchmarked_spend,
    coalesce(sum(price_premium * spend) / nullif(sum(spend), 0), 0) AS weighted_price_premium,
    round_even(100 * (1 + weighted_price_premium) * 10, 0) / 10 AS weighted_price_index,
    coalesce(sum(spend) FILTER (overpriced), 0) AS overpriced_spend,
    coalesce(overpriced_spend / nullif(benchmarked_spend, 0), 0) AS overpriced_share,
    count(DISTINCT item) AS n_items,
    count(DISTINCT item) FILTER (overpriced) AS n_overpriced_items,
    sum(excess_spend_vs_reference) AS excess_spend_vs_reference,
    overpriced_share > 0.5 AND n_overpriced_items >= 2 AS persistent_premium
FROM supplier_item_premium
GROUP BY supplier_id, supplier_name
