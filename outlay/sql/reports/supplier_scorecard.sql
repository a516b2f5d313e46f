-- Delivery, quality and contract use of the 25 largest suppliers.
WITH largest AS (
    SELECT
        supplier_id,
        supplier_name,
        sum(CAST(rint(line_spend * 100) AS DECIMAL(38, 0))) * 0.01 AS exact_spend,
        count(*) AS lines,
        count_if(on_time) AS punctual,
        count_if(is_defect) AS defective,
        count_if(contract_status = 'On-Contract') AS covered,
        stddev_pop(delay_days) AS delay_spread
    FROM pos
    GROUP BY ALL
    HAVING exact_spend >= :min_ranked_spend
    ORDER BY round(exact_spend) DESC, supplier_id, supplier_name
    LIMIT 25
)

SELECT
    supplier_id,
    supplier_name,
    double(round(exact_spend)) AS spend,
    lines,
    round(punctual / lines, 4) AS otd_rate,
    round(defective / lines, 4) AS defect_rate,
    round(covered / lines, 4) AS on_contract_rate,
    round(delay_spread, 2) AS delay_volatility,
    round(100 * punctual / lines, 1) AS delivery_score,
    -- Rounding to nine decimals first restores exact halves that the division blurred.
    round(round(greatest(100 - 100 * defective / lines / :worst_defect_rate, 0), 9), 1)
        AS quality_score,
    round(100 * covered / lines, 1) AS compliance_score
FROM largest
