-- uses: clean_ledger, supplier_operations, spend_by_supplier, supplier_price_volatility
-- uses: supplier_category_share, supplier_trend
WITH overdue AS (
    SELECT supplier_id, avg(delay_days) AS days FROM clean_ledger WHERE delay_days > 0 GROUP BY ALL
),
scored AS (
    SELECT supplier_id, supplier_name, named.spend, defect_rate, 1 - otd_rate AS late_rate,
        coalesce(overdue.days, 0) AS avg_late_delay,
        least(200 * late_rate + 1.2 * avg_late_delay, 100) AS delivery_risk,
        least(100 * defect_rate / 0.12, 100) AS quality_risk,
        least(500 * price_cv, 100) AS price_volatility_risk,
        least(100 * max_category_share / 0.60, 100) AS concentration_risk,
        least(greatest(1500 * d_defect, 0) + greatest(4 * d_delay, 0), 100) AS trend_risk,
        round_even(100 * (0.25 * delivery_risk + 0.25 * quality_risk + 0.20 * price_volatility_risk
            + 0.15 * concentration_risk + 0.15 * trend_risk), 0) / 100 AS composite_risk,
        [delivery_risk, quality_risk, price_volatility_risk, concentration_risk, trend_risk]
            AS risks
    FROM supplier_operations
    JOIN spend_by_supplier AS named USING (supplier_id)
    JOIN supplier_price_volatility USING (supplier_id)
    JOIN supplier_category_share USING (supplier_id)
    JOIN supplier_trend USING (supplier_id)
    LEFT JOIN overdue USING (supplier_id)
)
SELECT * EXCLUDE (risks),
    CASE
        WHEN composite_risk < 25 THEN 'LOW'
        WHEN composite_risk < 50 THEN 'MEDIUM'
        WHEN composite_risk < 75 THEN 'HIGH'
        ELSE 'CRITICAL'
    END AS risk_band,
    ['delivery', 'quality', 'price_volatility', 'concentration', 'trend']
        [list_position(risks, list_max(risks))] AS primary_risk_driver
FROM scored
