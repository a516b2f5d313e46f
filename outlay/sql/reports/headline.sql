-- The size of the ledger in one row. Only orders are counted on the lines; the other distinct
-- counts come from a rollup, so that no line is copied once for each of them.
WITH cells AS (
    SELECT
        supplier_id,
        category,
        business_unit,
        count(*) AS lines,
        sum(CAST(rint(line_spend * 100) AS DECIMAL(38, 0))) AS cents
    FROM pos
    GROUP BY ALL
)

SELECT
    coalesce(sum(lines), 0) AS po_lines,
    (SELECT count(DISTINCT po_id) FROM pos) AS purchase_orders,
    count(DISTINCT supplier_id) AS suppliers,
    count(DISTINCT category) AS categories,
    count(DISTINCT business_unit) AS business_units,
    double(round(sum(cents) * 0.01)) AS total_spend,
    round(try_divide(double(sum(cents)), 100 * sum(lines))) AS avg_line_spend
FROM cells
