-- uses: clean_ledger, category_price_dispersion
FROM (
    SELECT category, sum(line_spend) AS total_spend, count(DISTINCT supplier_id) AS suppliers,
        count(*) AS lines
    FROM clean_ledger
    WHERE category IS NOT NULL
    GROUP BY category
)
LEFT JOIN category_price_dispersion USING (category)
