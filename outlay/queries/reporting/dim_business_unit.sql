-- uses: clean_ledger
SELECT business_unit, sum(line_spend) AS total_spend, count(DISTINCT supplier_id) AS suppliers
FROM clean_ledger
WHERE business_unit IS NOT NULL
GROUP BY business_unit
