-- uses: category_holdings
SELECT category, sum(share * share) AS supplier_hhi, count(*) AS n_suppliers,
    max(share) AS top_supplier_share,
    (supplier_hhi >= 0.60 OR top_supplier_share >= 0.40) IS TRUE AS single_source_flag
FROM category_holdings
GROUP BY category
