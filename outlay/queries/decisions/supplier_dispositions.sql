-- uses: supplier_features, supplier_recommendations
SELECT supplier_id, supplier_name, primary_category, recommendation,
    CASE rule_no
        WHEN 1 THEN format('Critical risk band ({}); primary driver {}',
            round_even(composite_risk, 0)::BIGINT, primary_risk_driver)
        WHEN 2 THEN 'Poor quality + poor delivery + above-market price'
        WHEN 3 THEN 'Bottom-quartile performance, high risk and above-market price'
        WHEN 4 THEN format('Priced {}% above benchmark at acceptable performance',
            round_even(100 * weighted_price_premium, 0)::BIGINT)
        WHEN 5 THEN format('Priced {}% above benchmark (weak performer — hard bargaining)',
            round_even(100 * weighted_price_premium, 0)::BIGINT)
        WHEN 6 THEN format('Minor share in fragmented category ({} suppliers)',
            primary_cat_n_suppliers)
        WHEN 7 THEN 'Top-quartile performance at competitive price'
        ELSE 'Acceptable but no decisive lever; monitor'
    END AS recommendation_reason,
    features.spend, spi, weighted_price_premium, risk_band, features.savings_base
FROM supplier_features AS features JOIN supplier_recommendations USING (supplier_id)
