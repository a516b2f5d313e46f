-- uses: benchmark_lines, spend_by_supplier
WITH offers AS (
    SELECT supplier_id, supplier_name, category, item, region_tier,
        sum(unit_price * quantity) / sum(quantity) AS supplier_price,
        reference_price, competitive_price, sum(quantity) AS quantity,
        sum(line_spend::DECIMAL(18, 2))::DOUBLE AS spend, count(*) AS lines
    FROM benchmark_lines JOIN spend_by_supplier USING (supplier_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    supplier_price / reference_price - 1 AS price_premium,
    round_even(100 * supplier_price / reference_price * 10, 0) / 10 AS price_index,
    supplier_price / competitive_price - 1 AS premium_vs_competitive,
    price_premium > 0.10 AS overpriced,
    greatest((supplier_price - reference_price) * quantity, 0) AS excess_spend_vs_reference
FROM offers
