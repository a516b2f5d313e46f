-- uses: supplier_scorecard
WITH reweighted AS (
    SELECT weight_set, supplier_id, spi_rank AS standing_rank,
        round_even(100 * (w_cost * cost_score + w_delivery * delivery_score
            + w_quality * quality_score + w_compliance * compliance_score
            + w_leadtime * leadtime_score), 0) / 100 AS spi
    FROM supplier_scorecard
    JOIN weight_sets ON rank_confident
        AND abs(w_cost + w_delivery + w_quality + w_compliance + w_leadtime - 1) <= 1e-9
)
SELECT weight_set, supplier_id, spi,
    row_number() OVER (peers ORDER BY spi DESC, supplier_id) AS spi_rank,
    CASE
        WHEN spi >= quantile_cont(spi, 0.75) OVER peers THEN 'A'
        WHEN spi >= quantile_cont(spi, 0.50) OVER peers THEN 'B'
        WHEN spi >= quantile_cont(spi, 0.25) OVER peers THEN 'C'
        ELSE 'D'
    END AS performance_tier,
    standing_rank - spi_rank AS rank_gain
FROM reweighted
WINDOW peers AS (PARTITION BY weight_set)
