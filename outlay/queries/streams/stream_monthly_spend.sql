-- uses: ledger_upsert
WITH dated AS (
    SELECT *, (round_even(quantity * unit_price * 100, 0) / 100) AS amount,
        if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001',
            try_cast(order_date AS DATE), NULL) AS ordered,
        if(regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d') AND delivery_date >= '0001',
            try_cast(delivery_date AS DATE), NULL) AS delivered
    FROM ledger_upsert
    WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL AND category IS NOT NULL
        AND quantity > 0 AND unit_price > 0 AND NOT isnan(quantity) AND NOT isnan(unit_price)
)
SELECT strftime(ordered, '%Y-%m') AS order_month, category, count(*) AS lines, sum(amount) AS spend,
    coalesce(sum(amount) FILTER (contract_status = 'On-Contract'), 0) AS on_contract_spend
FROM dated
WHERE (delivered < ordered) IS NOT TRUE
GROUP BY ALL
