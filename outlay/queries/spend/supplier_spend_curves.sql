-- uses: exact_lines
WITH holdings AS (
    SELECT dimension, member, supplier_id, sum(amount) AS held
    FROM (
        SELECT 'year' AS dimension, order_year::VARCHAR AS member, supplier_id, amount
        FROM exact_lines
        UNION ALL SELECT 'category', category, supplier_id, amount FROM exact_lines
        UNION ALL SELECT 'business_unit', business_unit, supplier_id, amount FROM exact_lines
    )
    WHERE member IS NOT NULL
    GROUP BY ALL
)
SELECT dimension, member, supplier_id, held::DOUBLE AS spend,
    held::DOUBLE / nullif(sum(held) OVER whole, 0) AS share,
    (sum(held) OVER so_far)::DOUBLE / nullif(sum(held) OVER whole, 0) AS cum_share,
    row_number() OVER so_far AS rank,
    sum(held) OVER so_far - held < 0.8 * sum(held) OVER whole AS within_80pct
FROM holdings
WINDOW whole AS (PARTITION BY dimension, member), so_far AS (whole ORDER BY held DESC, supplier_id)
