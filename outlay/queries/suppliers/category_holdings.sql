-- uses: exact_lines
SELECT supplier_id, category, sum(amount) AS held,
    held::DOUBLE / nullif(sum(sum(amount)) OVER market, 0) AS share,
    count(*) OVER market AS rivals
FROM exact_lines
WHERE category IS NOT NULL
GROUP BY supplier_id, category
WINDOW market AS (PARTITION BY category)
