-- Per category, off-contract spend that had an on-contract alternative, and the premium paid on it.
WITH avoidable AS (
    SELECT
        category,
        CAST(rint(line_spend * 100) AS DECIMAL(38, 0)) AS cents,
        CAST(greatest(unit_price - on_contract_ref_price, 0) * quantity AS DECIMAL(28, 6))
            AS premium
    FROM priced_lines
    WHERE contract_status = 'Off-Contract' AND on_contract_ref_price IS NOT NULL
)

SELECT
    category,
    double(round(sum(cents) * 0.01)) AS off_contract_spend,
    double(round(sum(premium))) AS addressable_maverick_premium
FROM avoidable
GROUP BY category
