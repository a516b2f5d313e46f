-- uses: spend_by_dimension, supplier_scorecard, supplier_risk, item_source_concentration
-- uses: supplier_recommendations
WITH entries (panel, place, label, suppliers, spend) AS (
    SELECT 'top_categories', -spend, member, NULL, spend
    FROM spend_by_dimension WHERE dimension = 'category'
    UNION ALL
    SELECT 'supplier_detail', -spi, supplier_id, NULL, spend FROM supplier_scorecard
    UNION ALL
    SELECT 'top_risk', -composite_risk, supplier_id, NULL, spend FROM supplier_risk
    UNION ALL
    SELECT 'thin_items', -spend, item, n_suppliers, spend
    FROM item_source_concentration WHERE n_suppliers <= 2
    UNION ALL
    SELECT 'tiers', ascii(performance_tier), performance_tier, count(*), sum(spend)
    FROM supplier_scorecard WHERE rank_confident GROUP BY ALL
    UNION ALL
    SELECT 'risk_bands', min(composite_risk), risk_band, count(*), sum(spend)
    FROM supplier_risk GROUP BY ALL
    UNION ALL
    SELECT 'actions',
        list_position(['RETAIN', 'NEGOTIATE', 'CONSOLIDATE', 'REPLACE', 'MONITOR'], recommendation),
        recommendation, count(*), sum(spend)
    FROM supplier_recommendations GROUP BY ALL
)
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY place, label) AS position,
    label, suppliers, spend
FROM entries
QUALIFY position
    <= CASE panel WHEN 'top_categories' THEN 10 WHEN 'top_risk' THEN 12 ELSE position END
