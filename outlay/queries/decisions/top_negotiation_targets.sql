-- uses: negotiation_priority, supplier_features, supplier_recommendations
SELECT priority_rank, supplier_id, supplier_name, primary_category AS category,
    features.spend AS current_spend, weighted_price_index AS price_index_vs_benchmark,
    weighted_price_premium AS price_premium, features.savings_base AS modeled_savings_base,
    otd_rate AS on_time_delivery_rate, quality_score, on_contract_rate AS contract_compliance_rate,
    risk_band, recommendation AS recommended_action, priority_score
FROM negotiation_priority
JOIN supplier_features AS features USING (supplier_id)
JOIN supplier_recommendations USING (supplier_id)
WHERE priority_rank <= 10
