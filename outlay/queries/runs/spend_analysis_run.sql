-- uses: exact_lines
SELECT coalesce(sum(amount), 0)::DOUBLE AS total_spend,
    count(DISTINCT po_id) AS po_count,
    count(*) AS po_line_count,
    count(DISTINCT supplier_id) AS supplier_count,
    count(DISTINCT category) AS category_count,
    count(DISTINCT business_unit) AS business_unit_count,
    count(DISTINCT supplier_country) AS country_count,
    count(DISTINCT item) AS item_count,
    coalesce(sum(quantity), 0) AS total_quantity,
    (SELECT avg(value) FROM (SELECT sum(line_spend) AS value FROM exact_lines GROUP BY po_id))
        AS avg_po_value,
    avg(line_spend) AS avg_line_value,
    sum(unit_price * quantity) / sum(quantity) AS spend_weighted_avg_unit_price
FROM exact_lines
