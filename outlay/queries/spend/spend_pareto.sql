-- uses: exact_lines
WITH members AS (
    SELECT dimension, member, sum(amount) AS held
    FROM (
        SELECT 'supplier' AS dimension, supplier_id AS member, amount FROM exact_lines
        UNION ALL SELECT 'category', category, amount FROM exact_lines
        UNION ALL SELECT 'business_unit', business_unit, amount FROM exact_lines
    )
    WHERE member IS NOT NULL
    GROUP BY ALL
)
SELECT dimension, member, held::DOUBLE AS spend,
    held::DOUBLE / nullif(sum(held) OVER whole, 0) AS share,
    (sum(held) OVER so_far)::DOUBLE / nullif(sum(held) OVER whole, 0) AS cum_share,
    row_number() OVER so_far AS rank,
    sum(held) OVER so_far - held < 0.8 * sum(held) OVER whole AS within_80pct
FROM members
WINDOW whole AS (PARTITION BY dimension), so_far AS (whole ORDER BY held DESC, member)
