-- uses: savings_register, payment_terms_opportunity, ledger_span
WITH totals AS (
    SELECT *, (SELECT coalesce(sum(gross_gap), 0) FROM savings_register) AS gap FROM ledger_span
)
SELECT round_even(100 * years, 0) / 100 AS analyzed_years,
    all_spend AS total_spend,
    gap AS cost_savings_gross_gap,
    gap * 0.25 AS cost_savings_conservative,
    gap * 0.50 AS cost_savings_base,
    gap * 0.75 AS cost_savings_aggressive,
    round_even(1e4 * cost_savings_base / nullif(all_spend, 0), 0) / 100
        AS cost_savings_base_pct_of_spend,
    cost_savings_base / nullif(years, 0) AS cost_savings_base_annualized,
    (SELECT sum(annual_value) FROM payment_terms_opportunity) AS payment_terms_annual_value,
    (SELECT count(*) FROM savings_register) AS n_opportunities,
    (SELECT count(DISTINCT supplier_id) FROM savings_register) AS n_suppliers_with_opportunity
FROM totals
