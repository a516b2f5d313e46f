-- uses: supplier_scorecard, supplier_operations, supplier_price_position, supplier_risk
-- uses: supplier_category_share, savings_register
WITH stakes AS (
    SELECT supplier_id, sum(savings_base) AS savings,
        first(lever ORDER BY savings_base DESC, lever) AS primary_lever
    FROM savings_register
    GROUP BY supplier_id
)
SELECT supplier_id, card.supplier_name, card.spend, spi, performance_tier, cost_score,
    delivery_score, quality_score, compliance_score, leadtime_score, otd_rate, record.defect_rate,
    on_contract_rate, card.weighted_price_premium, weighted_price_index, persistent_premium,
    composite_risk, risk_band, max_category_share, primary_risk_driver,
    coalesce(savings, 0) AS savings_base, primary_lever, primary_category, primary_cat_n_suppliers
FROM supplier_scorecard AS card
JOIN supplier_operations AS record USING (supplier_id)
JOIN supplier_risk USING (supplier_id)
JOIN supplier_category_share USING (supplier_id)
LEFT JOIN supplier_price_position USING (supplier_id)
LEFT JOIN stakes USING (supplier_id)
