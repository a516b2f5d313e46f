-- uses: exact_lines
SELECT coalesce(sum(amount), 0)::DOUBLE AS all_spend,
    (max(order_date) - min(order_date)) / 365.25e0 AS years
FROM exact_lines
