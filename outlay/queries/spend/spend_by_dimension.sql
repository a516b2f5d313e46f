-- uses: exact_lines
SELECT dimension, member, sum(amount)::DOUBLE AS spend
FROM (
    SELECT 'category' AS dimension, category AS member, amount FROM exact_lines
    UNION ALL SELECT 'business_unit', business_unit, amount FROM exact_lines
    UNION ALL SELECT 'country', supplier_country, amount FROM exact_lines
    UNION ALL SELECT 'month', order_month, amount FROM exact_lines
    UNION ALL SELECT 'quarter', order_quarter, amount FROM exact_lines
)
WHERE member IS NOT NULL OR dimension IN ('month', 'quarter')
GROUP BY ALL
