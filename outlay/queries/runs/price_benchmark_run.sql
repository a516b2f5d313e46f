-- uses: benchmark_reference, supplier_item_premium, supplier_price_position, ledger_span
WITH coverage AS (
    SELECT count(*) AS peer_groups,
        coalesce(sum(group_spend), 0) / (SELECT nullif(all_spend, 0) FROM ledger_span) AS share
    FROM benchmark_reference
    WHERE benchmarkable
)
SELECT peer_groups AS benchmarkable_groups,
    round_even(1e4 * share, 0) / 1e4 AS benchmarkable_spend_share,
    (SELECT count(*) FROM supplier_item_premium WHERE overpriced)
        AS overpriced_supplier_item_combos,
    (SELECT coalesce(sum(excess_spend_vs_reference), 0) FROM supplier_item_premium)
        AS total_excess_vs_reference,
    (SELECT count(*) FROM supplier_price_position WHERE overpriced_spend > 0)
        AS n_overpriced_suppliers,
    (SELECT count(*) FROM supplier_price_position WHERE persistent_premium)
        AS n_persistent_premium_suppliers,
    (SELECT avg(price_premium) FROM supplier_item_premium WHERE overpriced)
        AS avg_overpriced_premium
FROM coverage
