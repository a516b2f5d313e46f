-- uses: exact_lines, category_concentration_risk
SELECT category, round(sum(amount))::DOUBLE AS spend,
    round(1e4 * sum(amount) / nullif(sum(sum(amount)) OVER (), 0)) / 100 AS pct_of_spend,
    count(DISTINCT supplier_id) AS suppliers,
    round(1e4 * any_value(markets.supplier_hhi)) / 1e4 AS supplier_hhi
FROM exact_lines LEFT JOIN category_concentration_risk AS markets USING (category)
GROUP BY category
