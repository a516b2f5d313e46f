-- uses: exact_lines
WITH sold AS (
    SELECT *, sum(amount) OVER (PARTITION BY item, supplier_name) AS name_spend
    FROM exact_lines
    WHERE item IS NOT NULL
)
SELECT item, count(DISTINCT supplier_id) AS n_suppliers, sum(amount)::DOUBLE AS spend,
    first(category ORDER BY row_no) FILTER (category IS NOT NULL) AS category,
    n_suppliers = 1 AS single_source_flag,
    n_suppliers = 2 AS dual_source_flag,
    first(supplier_name ORDER BY name_spend DESC, supplier_name) AS top_supplier
FROM sold
GROUP BY item
