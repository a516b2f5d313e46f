-- uses: supplier_features
SELECT row_number() OVER (ORDER BY spi DESC, supplier_id) AS position, supplier_id, supplier_name,
    spend, spi, performance_tier, cost_score, delivery_score, quality_score, compliance_score,
    leadtime_score, otd_rate, defect_rate
FROM supplier_features
