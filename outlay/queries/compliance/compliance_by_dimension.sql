-- uses: covered_lines
SELECT dimension, member,
    sum(amount)::DOUBLE AS total_spend,
    sum(covered)::DOUBLE AS on_contract_spend,
    count(*) AS lines,
    count(*) FILTER (NOT on_contract) AS off_contract_lines,
    sum(amount - covered)::DOUBLE AS off_contract_spend,
    on_contract_spend / nullif(total_spend, 0) AS compliance_rate,
    sum(premium) FILTER (dimension = 'category') AS addressable_premium
FROM (
    SELECT 'category' AS dimension, category AS member, * FROM covered_lines
    UNION ALL SELECT 'business_unit', business_unit, * FROM covered_lines
)
WHERE member IS NOT NULL
GROUP BY dimension, member
