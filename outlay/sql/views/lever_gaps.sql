-- The exact gap of each main lever over all its candidate lines; null for a lever without any.
WITH candidates AS (
    SELECT
        CASE
            WHEN benchmarkable AND contract_status = 'On-Contract'
                AND unit_price > reference_price * (1 + :overpriced_premium)
            THEN (unit_price - reference_price) * quantity
        END AS negotiation,
        CASE
            WHEN contract_status = 'Off-Contract' AND on_contract_ref_price IS NOT NULL
            THEN greatest(unit_price - on_contract_ref_price, 0) * quantity
        END AS compliance,
        CASE
            WHEN benchmarkable AND n_suppliers >= :fragmented_suppliers
            THEN (reference_price - competitive_price) * quantity * :shiftable_share
                * int(unit_price > competitive_price)
        END AS consolidation
    FROM priced_lines
),

totals AS (
    SELECT
        sum(CAST(negotiation AS DECIMAL(28, 6))) AS price_negotiation,
        sum(CAST(compliance AS DECIMAL(28, 6))) AS contract_compliance,
        sum(CAST(consolidation AS DECIMAL(28, 6))) AS supplier_consolidation
    FROM candidates
)

SELECT lever, gap
FROM totals
UNPIVOT INCLUDE NULLS (
    gap FOR lever IN (price_negotiation, contract_compliance, supplier_consolidation)
)
