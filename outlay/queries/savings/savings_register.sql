-- uses: savings_line_gaps, spend_by_supplier
SELECT supplier_id, supplier_name, category, lever,
    sum(line_spend) AS current_spend, sum(gap) AS gross_gap, count(*) AS lines,
    gross_gap * 0.25 AS savings_conservative,
    gross_gap * 0.50 AS savings_base,
    gross_gap * 0.75 AS savings_aggressive
FROM savings_line_gaps JOIN spend_by_supplier USING (supplier_id)
WHERE category IS NOT NULL
GROUP BY supplier_id, supplier_name, category, lever
HAVING gross_gap >= 2000
