-- uses: tiered_lines
SELECT po_line_id, supplier_id, item, region_tier, category, business_unit, quantity, unit_price,
    line_spend,
    median(if(on_contract, unit_price, NULL)) OVER (PARTITION BY item, region_tier)
        AS on_contract_ref_price,
    greatest(unit_price - on_contract_ref_price, 0) * quantity AS maverick_premium_value
FROM tiered_lines
QUALIFY NOT on_contract AND on_contract_ref_price IS NOT NULL
