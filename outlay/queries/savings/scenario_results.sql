-- uses: benchmark_lines, savings_line_gaps, payment_terms_opportunity, ledger_span
-- The three standard programmes and every what-if of the grid.
WITH asked (is_standard, scenario, capture_rate, premium_threshold, levers) AS (
    SELECT false, scenario, capture_rate, premium_threshold, levers FROM scenario_grid
    UNION ALL VALUES
        (true, 'CONSERVATIVE', 0.25, 0.15, ['price', 'compliance']),
        (true, 'BASE', 0.50, 0.10, ['price', 'compliance', 'consolidation']),
        (true, 'AGGRESSIVE', 0.75, 0.07, ['price', 'compliance', 'consolidation', 'payment_terms'])
),
short_names (lever, short_name) AS (
    VALUES ('contract_compliance', 'compliance'), ('supplier_consolidation', 'consolidation'),
        ('demand_aggregation', 'demand')
),
gaps AS (
    SELECT is_standard, scenario, 'price_negotiation' AS lever, supplier_id, category, line_spend,
        (unit_price - reference_price) * quantity AS gap
    FROM benchmark_lines
    JOIN asked ON unit_price > reference_price * (1 + premium_threshold)
    WHERE contract_status = 'On-Contract' AND list_contains(levers, 'price')
    UNION ALL
    SELECT is_standard, scenario, lever, supplier_id, category, line_spend, gap
    FROM savings_line_gaps
    JOIN short_names USING (lever)
    JOIN asked ON list_contains(levers, short_name)
),
registers AS (
    SELECT is_standard, scenario, lever, supplier_id, category,
        sum(line_spend) AS current_spend, sum(gap) AS gross_gap
    FROM gaps
    WHERE gap > 0 AND category IS NOT NULL
    GROUP BY ALL
    HAVING gross_gap >= 2000
),
totals AS (
    SELECT asked.*,
        coalesce(sum(current_spend), 0) AS addressable_spend,
        coalesce(sum(gross_gap), 0) AS gap,
        count(DISTINCT supplier_id) AS suppliers_affected,
        count(DISTINCT category) AS categories_affected
    FROM asked LEFT JOIN registers USING (is_standard, scenario)
    GROUP BY ALL
),
valued AS (
    SELECT *, gap * capture_rate AS cost_savings_period,
        gap * capture_rate / (SELECT nullif(years, 0) FROM ledger_span) AS cost_savings_annualized,
        if(list_contains(levers, 'payment_terms'),
            (SELECT sum(annual_value) FROM payment_terms_opportunity), 0) AS payment_terms_annual,
        (SELECT nullif(all_spend, 0) FROM ledger_span) AS all_spend
    FROM totals
)
SELECT is_standard, scenario, array_to_string(levers, ', ') AS levers, capture_rate,
    premium_threshold, addressable_spend, cost_savings_period, cost_savings_annualized,
    payment_terms_annual, cost_savings_annualized + payment_terms_annual AS total_annual_value,
    round_even(1e4 * cost_savings_period / all_spend, 0) / 100 AS savings_pct_of_spend,
    suppliers_affected, categories_affected
FROM valued
