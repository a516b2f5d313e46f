-- uses: exact_lines, spend_by_supplier
WITH regular_items AS (
    SELECT supplier_id, item, stddev_pop(unit_price) / avg(unit_price) AS variation,
        sum(line_spend) AS weight
    FROM exact_lines
    WHERE item IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT supplier_id, count(item) AS n_items,
    coalesce(sum(variation * weight) / nullif(sum(weight), 0), 0) AS price_cv
FROM spend_by_supplier LEFT JOIN regular_items USING (supplier_id)
GROUP BY supplier_id
