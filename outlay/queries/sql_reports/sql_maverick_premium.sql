-- uses: located_lines
SELECT category, round(sum(amount))::DOUBLE AS off_contract_spend,
    round(sum((greatest(unit_price - contracted, 0) * quantity)::DECIMAL(28, 6)))::DOUBLE
        AS addressable_maverick_premium
FROM located_lines
WHERE NOT on_contract AND contracted IS NOT NULL
GROUP BY category
