-- The 25 pairs of supplier and category with most spend above reference prices.
WITH offers AS (
    SELECT
        supplier_id,
        supplier_name,
        category,
        sum(CAST(rint(line_spend * 100) AS DECIMAL(38, 0))) AS cents,
        sum(quantity) AS units,
        sum(unit_price * quantity) / units AS price,
        max(reference_price) AS peer_price
    FROM priced_lines
    WHERE benchmarkable
    GROUP BY supplier_id, supplier_name, category, item, region_tier
),

pairs AS (
    SELECT
        supplier_id,
        supplier_name,
        category,
        double(round(sum(cents) * 0.01)) AS benchmarked_spend,
        round(try_divide(sum(cents * (price / peer_price - 1)), sum(cents)), 4)
            AS wtd_price_premium,
        double(
            round(sum(CAST(greatest(price - peer_price, 0) * units AS DECIMAL(28, 6))))
        ) AS modeled_excess_vs_reference,
        count_if(price > peer_price * (1 + :overpriced_premium)) AS n_overpriced_items
    FROM offers
    GROUP BY ALL
)

SELECT *
FROM pairs
WHERE modeled_excess_vs_reference > 0
ORDER BY modeled_excess_vs_reference DESC, supplier_id, supplier_name, category NULLS LAST
LIMIT 25
