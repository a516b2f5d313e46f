-- uses: covered_lines
SELECT supplier_id, arg_min(supplier_name, row_no) AS supplier_name,
    sum(amount)::DOUBLE AS total_spend,
    sum(covered)::DOUBLE AS on_contract_spend,
    count(*) AS lines,
    count(*) FILTER (NOT on_contract) AS off_contract_lines,
    sum(amount - covered)::DOUBLE AS off_contract_spend,
    on_contract_spend / nullif(total_spend, 0) AS compliance_rate,
    sum(premium) AS addressable_premium
FROM covered_lines
GROUP BY supplier_id
