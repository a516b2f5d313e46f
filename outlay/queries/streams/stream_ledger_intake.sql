-- uses: typed_rows, dq_row_flags
SELECT po_line_id, row_no, count(*) OVER (PARTITION BY po_line_id) AS copies,
    CASE
        WHEN missing_supplier THEN 'missing_supplier'
        WHEN missing_unit_price THEN 'missing_unit_price'
        WHEN nonpositive_quantity THEN 'nonpositive_quantity'
        WHEN nonpositive_unit_price THEN 'nonpositive_unit_price'
        WHEN delivery_before_order THEN 'delivery_before_order'
        ELSE 'accepted'
    END AS status,
    supplier_id,
    if(status = 'accepted', round_even(quantity * unit_price * 100, 0) / 100, NULL) AS line_spend
FROM typed_rows JOIN dq_row_flags USING (row_no, po_line_id)
QUALIFY NOT duplicate_po_line_id
