-- uses: tiered_lines, benchmark_reference, savings_line_gaps, new_purchases
WITH contract_prices AS (
    SELECT item, region_tier, median(unit_price) FILTER (on_contract) AS contract_price
    FROM tiered_lines
    GROUP BY item, region_tier
),
buyers AS (
    SELECT item, count(DISTINCT business_unit) AS units FROM tiered_lines GROUP BY item
),
since AS (
    SELECT new_purchases.category, sum(line_spend) AS spend,
        sum((unit_price - reference_price) * quantity) FILTER (
            benchmarkable AND on_contract AND unit_price > reference_price * (1 + 0.10e0)
        ) AS price_gap,
        sum((unit_price - contract_price) * quantity) FILTER (
            NOT on_contract AND unit_price > contract_price
        ) AS compliance_gap,
        sum((reference_price - competitive_price) * quantity * 0.60) FILTER (
            benchmarkable AND n_suppliers >= 3 AND unit_price > competitive_price
        ) AS consolidation_gap,
        sum(line_spend * 0.015) FILTER (
            benchmarkable AND units >= 3 AND unit_price <= reference_price
        ) AS demand_gap
    FROM new_purchases
    JOIN benchmark_reference USING (item, region_tier)
    JOIN contract_prices USING (item, region_tier)
    JOIN buyers USING (item)
    GROUP BY new_purchases.category
)
SELECT category, lever, baseline_spend, baseline_gap,
    coalesce(spend, 0) AS new_spend,
    new_spend * baseline_gap / nullif(baseline_spend, 0) AS expected_gap,
    coalesce(CASE lever
        WHEN 'price_negotiation' THEN price_gap
        WHEN 'contract_compliance' THEN compliance_gap
        WHEN 'supplier_consolidation' THEN consolidation_gap
        ELSE demand_gap
    END, 0) AS remaining_gap,
    expected_gap - remaining_gap AS realized_savings,
    1 - remaining_gap / nullif(expected_gap, 0) AS capture_rate
FROM (SELECT category, lever, sum(gap) AS baseline_gap FROM savings_line_gaps GROUP BY ALL)
JOIN (
    SELECT category, sum(amount)::DOUBLE AS baseline_spend FROM tiered_lines GROUP BY ALL
) USING (category)
LEFT JOIN since USING (category)
