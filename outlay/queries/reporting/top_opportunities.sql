-- uses: savings_register
SELECT row_number() OVER (ORDER BY savings_base DESC, supplier_id, category, lever) AS position,
    supplier_id, supplier_name, category, lever, current_spend, gross_gap, savings_base
FROM savings_register
QUALIFY position <= 20
