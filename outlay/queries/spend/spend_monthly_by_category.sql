-- uses: exact_lines
SELECT order_month, category, sum(amount)::DOUBLE AS spend
FROM exact_lines
WHERE category IS NOT NULL
GROUP BY ALL
