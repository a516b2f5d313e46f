-- Each category's spend, its share of the ledger, and how concentrated its suppliers are.
WITH holdings AS (
    SELECT category, sum(CAST(rint(line_spend * 100) AS DECIMAL(38, 0))) AS cents
    FROM pos
    GROUP BY category, supplier_id
),

categories AS (
    SELECT
        category,
        sum(cents) AS cents,
        sum(double(cents) * double(cents)) AS squares,
        count(*) AS suppliers
    FROM holdings
    GROUP BY category
)

SELECT
    category,
    double(round(cents * 0.01)) AS spend,
    round(try_divide(100 * double(cents), (SELECT double(sum(cents)) FROM holdings)), 2)
        AS pct_of_spend,
    suppliers,
    IF(category IS NULL, NULL, round(try_divide(squares, double(cents) * double(cents)), 4))
        AS supplier_hhi
FROM categories
