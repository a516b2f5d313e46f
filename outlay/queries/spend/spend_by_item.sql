-- uses: exact_lines
SELECT category, item, sum(amount)::DOUBLE AS spend
FROM exact_lines
WHERE category IS NOT NULL AND item IS NOT NULL
GROUP BY ALL
