-- uses: benchmark_reference
WITH offered AS (
    SELECT DISTINCT change_no, po_line_id, supplier_id, item, unit_price, quantity,
        coalesce(region_tier, 'HighCost') AS region_tier,
        if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001',
            try_cast(order_date AS DATE), NULL) AS ordered,
        if(regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d') AND delivery_date >= '0001',
            try_cast(delivery_date AS DATE), NULL) AS delivered
    FROM po_line_changes LEFT JOIN region_tiers USING (supplier_country)
    WHERE NOT cancelled AND supplier_id IS NOT NULL AND supplier_name IS NOT NULL
        AND quantity > 0 AND unit_price > 0 AND NOT isnan(quantity) AND NOT isnan(unit_price)
)
SELECT change_no, po_line_id, supplier_id, item, region_tier, unit_price, reference_price,
    unit_price / reference_price - 1 AS price_premium,
    (unit_price - reference_price) * quantity AS excess
FROM offered JOIN benchmark_reference USING (item, region_tier)
WHERE benchmarkable AND unit_price > reference_price * 1.1e0 AND (delivered < ordered) IS NOT TRUE
