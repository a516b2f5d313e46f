-- uses: spend_analysis_run
SELECT po_line_count AS po_lines, po_count AS purchase_orders, supplier_count AS suppliers,
    category_count AS categories, business_unit_count AS business_units,
    if(po_line_count > 0, round(total_spend), NULL) AS total_spend,
    round(avg_line_value) AS avg_line_spend
FROM spend_analysis_run
