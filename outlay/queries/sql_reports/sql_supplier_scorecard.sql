-- uses: exact_lines
SELECT supplier_id, supplier_name, round(sum(amount))::DOUBLE AS spend, count(*) AS lines,
    round(1e4 * count(*) FILTER (on_time) / lines) / 1e4 AS otd_rate,
    round(1e4 * count(*) FILTER (is_defect) / lines) / 1e4 AS defect_rate,
    round(1e4 * count(*) FILTER (on_contract) / lines) / 1e4 AS on_contract_rate,
    round(100 * stddev_pop(delay_days)) / 100 AS delay_volatility,
    round(1e3 * count(*) FILTER (on_time) / lines) / 10 AS delivery_score,
    round(greatest(12e3 * lines - 1e5 * count(*) FILTER (is_defect), 0) / (12 * lines)) / 10
        AS quality_score,
    round(1e3 * count(*) FILTER (on_contract) / lines) / 10 AS compliance_score
FROM exact_lines
GROUP BY supplier_id, supplier_name
HAVING sum(amount) >= 250000
ORDER BY spend DESC, supplier_id, supplier_name
LIMIT 25
