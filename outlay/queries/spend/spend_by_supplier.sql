-- uses: exact_lines
SELECT supplier_id, arg_min(supplier_name, row_no) AS supplier_name, sum(amount)::DOUBLE AS spend,
    count(*) AS lines, count(DISTINCT category) AS categories
FROM exact_lines
GROUP BY supplier_id
