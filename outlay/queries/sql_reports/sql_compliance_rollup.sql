-- uses: exact_lines
SELECT grouping(category) = 1 AS is_total, category,
    round(sum(amount))::DOUBLE AS total_spend,
    round(sum(amount) FILTER (on_contract))::DOUBLE AS on_contract_spend,
    round(1e4 * sum(if(on_contract, amount, 0)) / nullif(sum(amount), 0)) / 100 AS compliance_pct
FROM exact_lines
GROUP BY GROUPING SETS ((category), ())
