-- uses: tiered_lines, supplier_dispositions
WITH offers AS (
    SELECT supplier_id, item, region_tier, recommendation, risk_band,
        sum(quantity) AS units,
        sum(amount)::DOUBLE AS paid,
        round_even(paid / units * 1e4, 0) / 1e4 AS price
    FROM tiered_lines JOIN supplier_dispositions USING (supplier_id)
    GROUP BY supplier_id, item, region_tier, recommendation, risk_band
),
best AS (
    SELECT item, region_tier, supplier_id AS alternative_id, price AS alternative_price,
        count(*) OVER (PARTITION BY item, region_tier) AS alternatives
    FROM offers
    WHERE recommendation != 'REPLACE' AND risk_band IN ('LOW', 'MEDIUM')
    QUALIFY row_number() OVER (PARTITION BY item, region_tier ORDER BY price, supplier_id) = 1
)
SELECT supplier_id, item, region_tier, units AS quantity, paid AS spend, price,
    coalesce(alternatives, 0) AS alternatives, alternative_id, alternative_price,
    (alternative_price - price) * units AS cost_change
FROM offers LEFT JOIN best USING (item, region_tier)
WHERE recommendation = 'REPLACE'
