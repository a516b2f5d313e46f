-- uses: supplier_risk
SELECT row_number() OVER (ORDER BY composite_risk DESC, supplier_id) AS position, supplier_id,
    supplier_name, composite_risk, risk_band, primary_risk_driver, spend
FROM supplier_risk
QUALIFY position <= 12
