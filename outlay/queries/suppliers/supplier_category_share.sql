-- uses: spend_by_supplier, category_holdings
SELECT supplier_id, coalesce(max(share), 0) AS max_category_share,
    first(category ORDER BY held DESC, category) AS primary_category,
    first(rivals ORDER BY held DESC, category) AS primary_cat_n_suppliers
FROM spend_by_supplier LEFT JOIN category_holdings USING (supplier_id)
GROUP BY supplier_id
