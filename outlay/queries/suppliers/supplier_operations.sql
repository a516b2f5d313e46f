-- uses: exact_lines
SELECT supplier_id, sum(amount)::DOUBLE AS spend, count(*) AS lines,
    count(*) FILTER (on_time) / lines AS otd_rate,
    count(*) FILTER (is_defect) / lines AS defect_rate,
    count(*) FILTER (on_contract) / lines AS on_contract_rate,
    coalesce(stddev_samp(delay_days), 0) AS delay_std,
    avg(delay_days) AS delay_mean,
    avg(lead_time_days) AS lead_time_mean,
    count(DISTINCT category) AS categories
FROM exact_lines
GROUP BY supplier_id
