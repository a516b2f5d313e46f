-- uses: clean_ledger, benchmark_lines, benchmark_reference, maverick_lines
FROM (
    SELECT po_line_id, 'price_negotiation' AS lever, supplier_id, category, line_spend,
        (unit_price - reference_price) * quantity AS gap
    FROM benchmark_lines
    WHERE contract_status = 'On-Contract' AND unit_price > reference_price * (1 + 0.10e0)
    UNION ALL
    SELECT po_line_id, 'contract_compliance', supplier_id, category, line_spend,
        maverick_premium_value
    FROM maverick_lines
    UNION ALL
    SELECT po_line_id, 'supplier_consolidation', supplier_id, category, line_spend,
        (reference_price - competitive_price) * quantity * 0.60
    FROM benchmark_lines
    SEMI JOIN (FROM benchmark_reference WHERE n_suppliers >= 3) USING (item, region_tier)
    WHERE unit_price > competitive_price
    UNION ALL
    SELECT po_line_id, 'demand_aggregation', supplier_id, category, line_spend, line_spend * 0.015
    FROM benchmark_lines
    WHERE unit_price <= reference_price AND item IN (
        SELECT item FROM clean_ledger GROUP BY item HAVING count(DISTINCT business_unit) >= 3
    )
)
WHERE gap > 0
