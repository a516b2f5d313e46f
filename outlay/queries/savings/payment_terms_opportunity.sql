-- uses: clean_ledger, ledger_span
SELECT 'dpo_extension' AS lever, payment_terms, annual_spend,
    (60 - term_days)::INT AS extra_days,
    annual_spend * extra_days / 365 AS working_capital_released,
    0.09 * working_capital_released AS annual_value
FROM (
    SELECT payment_terms, term_days,
        sum(line_spend) / (SELECT nullif(years, 0) FROM ledger_span) AS annual_spend
    FROM clean_ledger JOIN payment_term_days USING (payment_terms)
    WHERE term_days < 60
    GROUP BY payment_terms, term_days
)
UNION ALL
SELECT 'early_pay_discount', '2_10_NET30', yearly, 0, 0, yearly * 0.02 * 0.50
FROM (
    SELECT coalesce(sum(line_spend), 0) / (SELECT nullif(years, 0) FROM ledger_span) AS yearly
    FROM clean_ledger
    WHERE payment_terms = '2_10_NET30'
)
