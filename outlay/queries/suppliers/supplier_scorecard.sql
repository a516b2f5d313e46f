-- uses: supplier_operations, spend_by_supplier, supplier_price_position
WITH scored AS (
    SELECT supplier_id, named.supplier_name, named.spend,
        coalesce(prices.weighted_price_premium, 0) AS premium,
        least(greatest(100 * (0.30 - premium) / 0.35, 0), 100) AS cost_score,
        100 * otd_rate AS delivery_score,
        greatest(100 * (1 - defect_rate / 0.12), 0) AS quality_score,
        100 * on_contract_rate AS compliance_score,
        greatest(100 * (1 - delay_std / 30), 0) AS leadtime_score,
        round_even(100 * (0.30 * cost_score + 0.20 * delivery_score + 0.20 * quality_score
            + 0.15 * compliance_score + 0.15 * leadtime_score), 0) / 100 AS spi,
        named.spend >= 250000 AS rank_confident
    FROM supplier_operations
    JOIN spend_by_supplier AS named USING (supplier_id)
    LEFT JOIN supplier_price_position AS prices USING (supplier_id)
)
SELECT * RENAME (premium AS weighted_price_premium),
    if(rank_confident, row_number() OVER (peers ORDER BY spi DESC, supplier_id), NULL) AS spi_rank,
    CASE
        WHEN NOT rank_confident THEN 'Unranked'
        WHEN spi >= quantile_cont(spi, 0.75) OVER peers THEN 'A'
        WHEN spi >= quantile_cont(spi, 0.50) OVER peers THEN 'B'
        WHEN spi >= quantile_cont(spi, 0.25) OVER peers THEN 'C'
        ELSE 'D'
    END AS performance_tier
FROM scored
WINDOW peers AS (PARTITION BY rank_confident)
