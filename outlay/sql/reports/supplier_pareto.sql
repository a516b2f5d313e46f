-- The supplier Pareto curve. Equal spends share a point, and the one that crosses is outside.
SELECT
    rank AS rnk,
    supplier_id,
    supplier_name,
    double(round(cents * 0.01)) AS spend,
    round(try_divide(100 * double(cents_at_or_above), double(all_cents)), 2) AS cumulative_pct,
    IF(try_divide(double(cents_at_or_above), double(all_cents)) <= :pareto_share, 1, 0)
        AS within_top_80pct
FROM supplier_curve
