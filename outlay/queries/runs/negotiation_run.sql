-- uses: top_negotiation_targets, ledger_span
WITH totals AS (
    SELECT coalesce(sum(current_spend), 0) AS top_targets_spend,
        coalesce(sum(modeled_savings_base), 0) AS top_targets_modeled_savings,
        (SELECT nullif(all_spend, 0) FROM ledger_span) AS all_spend
    FROM top_negotiation_targets
)
SELECT 10 AS top_n, * EXCLUDE (all_spend),
    round_even(1e4 * top_targets_spend / all_spend, 0) / 100 AS top_targets_spend_share
FROM totals
