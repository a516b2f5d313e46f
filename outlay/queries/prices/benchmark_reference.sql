-- uses: tiered_lines
WITH first_bookings AS (
    SELECT item, first(category ORDER BY row_no) AS category FROM tiered_lines GROUP BY item
),
peers AS (
    SELECT item, region_tier,
        quantile_cont(unit_price, 0.5) AS reference_price,
        quantile_cont(unit_price, 0.25) AS competitive_price,
        sum(unit_price * quantity) / sum(quantity) AS weighted_avg_price,
        min(unit_price) AS min_price,
        max(unit_price) AS max_price,
        stddev_pop(unit_price) / avg(unit_price) AS price_cv,
        count(*) AS n_txns,
        count(DISTINCT supplier_id) AS n_suppliers,
        sum(amount)::DOUBLE AS group_spend,
        n_txns >= 20 AND n_suppliers >= 2 AS benchmarkable
    FROM tiered_lines
    GROUP BY item, region_tier
)
FROM peers JOIN first_bookings USING (item)
