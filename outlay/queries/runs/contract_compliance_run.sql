-- uses: covered_lines, maverick_lines, supplier_compliance
SELECT coalesce(sum(amount), 0)::DOUBLE AS total_spend,
    coalesce(sum(covered), 0)::DOUBLE AS on_contract_spend,
    coalesce(sum(amount - covered), 0)::DOUBLE AS off_contract_spend,
    round_even(1e4 * on_contract_spend / nullif(total_spend, 0), 0) / 1e4 AS compliance_rate_spend,
    round_even(1e4 * count(*) FILTER (on_contract) / nullif(count(*), 0), 0) / 1e4
        AS compliance_rate_count,
    0.9e0 AS compliance_target,
    greatest(0.9 * total_spend - on_contract_spend, 0) AS gap_to_target_spend,
    (SELECT coalesce(sum(line_spend), 0) FROM maverick_lines) AS redirectable_off_contract_spend,
    coalesce(sum(premium), 0) AS addressable_maverick_premium,
    (SELECT count(*) FROM supplier_compliance WHERE compliance_rate < 0.5)
        AS n_suppliers_below_50pct_compliance
FROM covered_lines
