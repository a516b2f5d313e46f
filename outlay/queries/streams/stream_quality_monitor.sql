-- uses: dq_row_flags
SELECT loaded_at::DATE AS load_day, count(*) AS raw_rows,
    count(*) FILTER (missing_supplier) AS missing_supplier,
    count(*) FILTER (missing_unit_price) AS missing_unit_price,
    count(*) FILTER (nonpositive_quantity) AS nonpositive_quantity,
    count(*) FILTER (nonpositive_unit_price) AS nonpositive_unit_price,
    count(*) FILTER (delivery_before_order) AS delivery_before_order,
    count(*) FILTER (missing_supplier OR missing_unit_price OR nonpositive_quantity
        OR nonpositive_unit_price OR delivery_before_order) AS error_rows,
    count(*) FILTER (missing_or_unparseable_date OR delivery_slip_gt_120d
        OR invalid_contract_status OR invalid_quality_label) AS warning_rows,
    1 - error_rows / raw_rows AS pass_rate
FROM po_lines JOIN dq_row_flags USING (row_no)
GROUP BY load_day
