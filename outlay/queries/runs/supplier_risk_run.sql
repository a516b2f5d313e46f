-- uses: supplier_risk, category_concentration_risk, item_source_concentration
SELECT count(*) FILTER (risk_band = 'CRITICAL') AS critical_suppliers,
    count(*) FILTER (risk_band = 'HIGH') AS high_suppliers,
    count(*) FILTER (risk_band = 'MEDIUM') AS medium_suppliers,
    count(*) FILTER (risk_band = 'LOW') AS low_suppliers,
    coalesce(sum(spend) FILTER (composite_risk >= 50), 0) AS spend_at_high_or_critical,
    (SELECT count(*) FROM category_concentration_risk WHERE single_source_flag)
        AS single_source_categories,
    (SELECT count(*) FROM item_source_concentration WHERE n_suppliers = 1) AS single_source_items,
    (SELECT coalesce(sum(spend), 0) FROM item_source_concentration WHERE n_suppliers = 1)
        AS single_source_item_spend,
    (SELECT count(*) FROM item_source_concentration WHERE n_suppliers = 2) AS dual_source_items,
    count(*) FILTER (late_rate > 0.25) AS n_chronically_late,
    count(*) FILTER (defect_rate > 0.05) AS n_high_defect
FROM supplier_risk
