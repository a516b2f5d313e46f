-- uses: spend_pareto
WITH suppliers AS (FROM spend_pareto WHERE dimension = 'supplier'),
categories AS (FROM spend_pareto WHERE dimension = 'category')
SELECT
    (SELECT count(*) FROM suppliers WHERE within_80pct) AS suppliers_for_80pct_spend,
    (SELECT round_even(1e3 * count(*) FILTER (within_80pct) / nullif(count(*), 0), 0) / 10
        FROM suppliers) AS suppliers_for_80pct_pct,
    (SELECT count(*) FROM categories WHERE within_80pct) AS categories_for_80pct_spend,
    (SELECT round_even(1e4 * coalesce(sum(share * share), 0), 0) / 1e4 FROM suppliers)
        AS supplier_spend_hhi,
    (SELECT round_even(1e4 * coalesce(sum(share * share), 0), 0) / 1e4 FROM categories)
        AS category_spend_hhi,
    (SELECT round_even(1e4 * coalesce(sum(share), 0), 0) / 1e4 FROM suppliers WHERE rank <= 10)
        AS top10_supplier_spend_share
