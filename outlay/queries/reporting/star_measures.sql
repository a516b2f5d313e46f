-- uses: exact_lines, supplier_risk
SELECT grouping(order_year, category, business_unit)::INT AS rolled_up,
    order_year, category, business_unit,
    sum(amount)::DOUBLE AS total_spend,
    sum(if(on_contract, amount, 0))::DOUBLE AS on_contract_spend,
    on_contract_spend / nullif(total_spend, 0) AS compliance_rate,
    avg(on_time::INT) AS otd_rate,
    avg(is_defect::INT) AS defect_rate,
    count(DISTINCT supplier_id) AS supplier_count,
    sum(if(risk_band IN ('HIGH', 'CRITICAL'), amount, 0))::DOUBLE AS spend_at_risk
FROM exact_lines JOIN supplier_risk USING (supplier_id)
GROUP BY CUBE (order_year, category, business_unit)
HAVING count(*) > 0
