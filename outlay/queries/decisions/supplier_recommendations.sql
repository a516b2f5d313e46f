-- uses: supplier_features
WITH judged AS (
    SELECT *,
        round(100 * spi) >= quantile_cont(round(100 * spi), 0.6) OVER () - 1e-9 AS strong,
        round(100 * spi) <= quantile_cont(round(100 * spi), 0.3) OVER () + 1e-9 AS weak,
        weighted_price_premium > 0.10 AS dear,
        risk_band IN ('HIGH', 'CRITICAL') AS risky
    FROM supplier_features
),
decided AS (
    SELECT *,
        CASE
            WHEN risk_band = 'CRITICAL' THEN 1
            WHEN quality_score < 50 AND delivery_score < 60 AND dear THEN 2
            WHEN weak AND dear AND risky THEN 3
            WHEN dear AND NOT weak THEN 4
            WHEN dear AND weak THEN 5
            WHEN primary_cat_n_suppliers >= 3 AND max_category_share < 0.08
                AND quality_score >= 50 THEN 6
            WHEN strong AND weighted_price_premium < 0.03 AND NOT risky THEN 7
            ELSE 8
        END AS rule_no
    FROM judged
)
SELECT supplier_id,
    CASE
        WHEN rule_no <= 3 THEN 'REPLACE'
        WHEN rule_no <= 5 THEN 'NEGOTIATE'
        WHEN rule_no = 6 THEN 'CONSOLIDATE'
        WHEN rule_no = 7 THEN 'RETAIN'
        ELSE 'MONITOR'
    END AS recommendation,
    rule_no, spend, savings_base
FROM decided
