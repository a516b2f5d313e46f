SELECT * REPLACE (
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
        THEN try_cast(order_date AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(promised_date, '\d{4}-\d\d-\d\d') AND promised_date >= '0001'
        THEN try_cast(promised_date AS DATE) END AS promised_date,
    CASE WHEN regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d') AND delivery_date >= '0001'
        THEN try_cast(delivery_date AS DATE) END AS delivery_date,
    CASE WHEN NOT isnan(quantity) THEN quantity END AS quantity,
    CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price,
    CASE WHEN NOT isnan(line_spend) THEN line_spend END AS line_spend
)
FROM po_lines
