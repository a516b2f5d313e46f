-- uses: located_lines
WITH offers AS (
    SELECT supplier_id, supplier_name, category, item, region_tier, middle,
        sum(amount) AS paid, sum(quantity) AS units, sum(unit_price * quantity) / units AS price
    FROM located_lines
    WHERE comparable
    GROUP BY supplier_id, supplier_name, category, item, region_tier, middle
)
FROM (
    SELECT supplier_id, supplier_name, category, round(sum(paid))::DOUBLE AS benchmarked_spend,
        round(1e4 * sum(paid * (price / middle - 1)) / nullif(sum(paid), 0)) / 1e4
            AS wtd_price_premium,
        round(sum((greatest(price - middle, 0) * units)::DECIMAL(28, 6)))::DOUBLE
            AS modeled_excess_vs_reference,
        count(*) FILTER (price > 1.1e0 * middle) AS n_overpriced_items
    FROM offers
    GROUP BY ALL
)
WHERE modeled_excess_vs_reference > 0
ORDER BY modeled_excess_vs_reference DESC, supplier_id, supplier_name, category NULLS LAST
LIMIT 25
