-- uses: clean_ledger, supplier_features, supplier_dispositions, supplier_price_position
WITH homes AS (
    SELECT supplier_id, supplier_country
    FROM clean_ledger
    WHERE supplier_country IS NOT NULL
    GROUP BY supplier_id, supplier_country
    QUALIFY row_number()
        OVER (PARTITION BY supplier_id ORDER BY count(*) DESC, supplier_country) = 1
)
SELECT supplier_id, features.supplier_name, features.spend, features.spi, performance_tier,
    cost_score, delivery_score, quality_score, compliance_score, leadtime_score, otd_rate,
    defect_rate, on_contract_rate, composite_risk, features.risk_band, primary_risk_driver,
    recommendation, recommendation_reason, features.primary_category,
    prices.weighted_price_premium, prices.weighted_price_index, supplier_country
FROM supplier_features AS features
JOIN supplier_dispositions USING (supplier_id)
LEFT JOIN supplier_price_position AS prices USING (supplier_id)
LEFT JOIN homes USING (supplier_id)
