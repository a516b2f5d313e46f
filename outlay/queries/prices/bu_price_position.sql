-- uses: benchmark_lines
SELECT business_unit, sum(line_spend) AS benchmarked_spend,
    sum((unit_price / reference_price - 1) * line_spend) / nullif(sum(line_spend), 0)
        AS weighted_price_premium,
    sum(greatest(unit_price - reference_price, 0) * quantity) AS excess_spend_vs_reference
FROM benchmark_lines
WHERE business_unit IS NOT NULL
GROUP BY business_unit
