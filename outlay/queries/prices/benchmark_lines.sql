-- uses: tiered_lines, benchmark_reference
SELECT po_line_id, supplier_id, item, region_tier, tiered_lines.category, business_unit,
    contract_status, quantity, unit_price, line_spend, reference_price, competitive_price
FROM tiered_lines JOIN benchmark_reference USING (item, region_tier)
WHERE benchmarkable
