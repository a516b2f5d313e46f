-- uses: typed_rows, dq_row_flags
SELECT
    * EXCLUDE (loaded_at) REPLACE (
        round_even(quantity * unit_price * 100, 0) / 100 AS line_spend,
        if(contract_status = 'On-Contract', 'On-Contract', 'Off-Contract') AS contract_status
    ),
    (delivery_date <= promised_date) IS TRUE AS on_time,
    (delivery_date - order_date)::INT AS lead_time_days,
    (promised_date - order_date)::INT AS promised_lead_days,
    (delivery_date - promised_date)::INT AS delay_days,
    (quality_outcome IN ('MAJOR_DEFECT', 'REJECTED')) IS TRUE AS is_defect,
    strftime(order_date, '%Y-%m') AS order_month,
    year(order_date) || 'Q' || quarter(order_date) AS order_quarter,
    year(order_date)::INT AS order_year
FROM typed_rows
WHERE row_no IN (SELECT row_no FROM dq_row_flags WHERE NOT removed)
