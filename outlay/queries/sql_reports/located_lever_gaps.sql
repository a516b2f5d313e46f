-- uses: located_lines
SELECT 'price_negotiation' AS lever,
    sum(((unit_price - middle) * quantity)::DECIMAL(28, 6)) AS gap
FROM located_lines
WHERE comparable AND on_contract AND unit_price > middle * 1.1e0
UNION ALL
SELECT 'contract_compliance', sum((greatest(unit_price - contracted, 0) * quantity)::DECIMAL(28, 6))
FROM located_lines
WHERE NOT on_contract AND contracted IS NOT NULL
UNION ALL
SELECT 'supplier_consolidation',
    sum(if(unit_price > keen, (middle - keen) * quantity * 0.6, 0)::DECIMAL(28, 6))
FROM located_lines
WHERE comparable AND sellers >= 3
