-- uses: savings_line_gaps, located_lever_gaps
WITH levers (lever) AS (
    VALUES ('price_negotiation'), ('contract_compliance'), ('supplier_consolidation'),
        ('demand_aggregation')
),
sized AS (
    SELECT *, sum(gap) OVER (PARTITION BY supplier_id, category, lever) AS opportunity
    FROM savings_line_gaps
),
split AS (
    SELECT lever, coalesce(sum(gap), 0) AS line_gap,
        coalesce(sum(gap) FILTER (category IS NULL), 0) AS uncategorized_gap,
        coalesce(sum(gap) FILTER (category IS NOT NULL AND opportunity < 2000), 0)
            AS below_floor_gap,
        coalesce(sum(gap) FILTER (category IS NOT NULL AND opportunity >= 2000), 0) AS register_gap
    FROM levers LEFT JOIN sized USING (lever)
    GROUP BY lever
)
SELECT split.*, gap::DOUBLE AS sql_gap, sql_gap - line_gap AS country_effect
FROM split LEFT JOIN located_lever_gaps USING (lever)
