-- uses: tiered_lines
SELECT item, region_tier, median(unit_price) FILTER (on_contract) AS on_contract_ref_price,
    median(unit_price) AS reference_price
FROM tiered_lines
GROUP BY item, region_tier
HAVING bool_or(on_contract)
