-- uses: clean_ledger
SELECT po_line_id, po_id, supplier_id, category, business_unit, item, order_date, quantity,
    unit_price, line_spend, payment_terms, contract_status, on_time, is_defect, delay_days,
    lead_time_days, strftime(order_date, '%Y%m%d')::INT AS date_key
FROM clean_ledger
