-- uses: typed_rows, ledger_upsert
-- The sound lines that the feed adds, with price outliers judged by the ledger's prices.
WITH centred AS (
    SELECT item, unit_price, median(unit_price) OVER (PARTITION BY item) AS item_median
    FROM typed_rows
),
norms AS (
    SELECT item, item_median, median(abs(unit_price - item_median)) AS item_mad
    FROM centred
    GROUP BY item, item_median
),
added AS (
    SELECT *,
        if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001',
            try_cast(order_date AS DATE), NULL) AS ordered,
        if(regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d') AND delivery_date >= '0001',
            try_cast(delivery_date AS DATE), NULL) AS delivered,
        0.6745 * abs(unit_price - item_median) / nullif(item_mad, 0) AS robust_z
    FROM ledger_upsert LEFT JOIN norms USING (item)
    WHERE origin = 'inserted'
)
SELECT item, category, quantity, unit_price,
    coalesce(region_tier, 'HighCost') AS region_tier,
    round_even(quantity * unit_price * 100, 0) / 100 AS line_spend,
    (contract_status = 'On-Contract') IS TRUE AS on_contract
FROM added LEFT JOIN region_tiers USING (supplier_country)
WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND NOT isnan(quantity) AND NOT isnan(unit_price)
    AND (delivered < ordered OR unit_price > 4 * item_median OR robust_z > 8) IS NOT TRUE
