-- Contract coverage per category and overall. Unlike ROLLUP, this gives a total without lines too.
WITH lines AS (
    SELECT category, contract_status, CAST(rint(line_spend * 100) AS DECIMAL(38, 0)) AS cents
    FROM pos
),

categories AS (
    SELECT
        category,
        sum(cents) AS cents,
        sum(cents) FILTER (WHERE contract_status = 'On-Contract') AS covered
    FROM lines
    GROUP BY category
),

levels AS (
    SELECT false AS is_total, category, cents, covered FROM categories
    UNION ALL
    SELECT true, NULL, sum(cents), sum(covered) FROM categories
)

SELECT
    is_total,
    category,
    double(round(cents * 0.01)) AS total_spend,
    double(round(covered * 0.01)) AS on_contract_spend,
    round(try_divide(100 * coalesce(double(covered), 0), double(cents)), 2) AS compliance_pct
FROM levels
