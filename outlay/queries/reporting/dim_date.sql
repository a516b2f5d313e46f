-- uses: clean_ledger
SELECT order_date, strftime(order_date, '%Y%m%d')::INT AS date_key, year(order_date)::INT AS year,
    year(order_date) || 'Q' || quarter(order_date) AS quarter,
    strftime(order_date, '%Y-%m') AS month, strftime(order_date, '%b %Y') AS month_name
FROM (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS order_date
    FROM clean_ledger
)
