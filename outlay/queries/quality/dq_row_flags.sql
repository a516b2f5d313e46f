-- uses: typed_rows, dq_price_outliers
WITH flags AS (
    SELECT row_no, po_line_id,
        row_no > min(row_no) OVER (PARTITION BY po_line_id) AS duplicate_po_line_id,
        row_no > min(row_no) OVER (
            PARTITION BY po_id, po_line_id, supplier_id, supplier_name, supplier_country, item,
                category, business_unit, order_date, promised_date, delivery_date, quantity,
                unit_price, line_spend, payment_terms, contract_status, quality_outcome
        ) AS exact_duplicate_rows,
        supplier_id IS NULL OR supplier_name IS NULL AS missing_supplier,
        unit_price IS NULL AS missing_unit_price,
        (quantity > 0) IS NOT TRUE AS nonpositive_quantity,
        (unit_price <= 0) IS TRUE AS nonpositive_unit_price,
        (delivery_date < order_date) IS TRUE AS delivery_before_order,
        order_date IS NULL OR promised_date IS NULL OR delivery_date IS NULL
            AS missing_or_unparseable_date,
        (delivery_date - promised_date > 120) IS TRUE AS delivery_slip_gt_120d,
        row_no IN (SELECT row_no FROM dq_price_outliers) AS extreme_unit_price_outlier,
        (contract_status IN ('On-Contract', 'Off-Contract')) IS NOT TRUE AS invalid_contract_status,
        (quality_outcome IN ('OK', 'MINOR_DEFECT', 'MAJOR_DEFECT', 'REJECTED')) IS NOT TRUE
            AS invalid_quality_label
    FROM typed_rows
)
SELECT *,
    duplicate_po_line_id OR missing_supplier OR missing_unit_price OR nonpositive_quantity
        OR nonpositive_unit_price OR delivery_before_order OR extreme_unit_price_outlier AS removed
FROM flags
