-- uses: dq_row_flags
WITH checks (name, action, severity) AS (
    VALUES
        ('duplicate_po_line_id', 'removed (keep first)', 'error'),
        ('exact_duplicate_rows', 'flagged (subset of above)', 'warning'),
        ('missing_supplier', 'removed', 'error'),
        ('missing_unit_price', 'removed', 'error'),
        ('nonpositive_quantity', 'removed', 'error'),
        ('nonpositive_unit_price', 'removed', 'error'),
        ('delivery_before_order', 'removed', 'error'),
        ('missing_or_unparseable_date', 'flagged', 'warning'),
        ('delivery_slip_gt_120d', 'flagged (kept)', 'warning'),
        ('extreme_unit_price_outlier', 'removed', 'error'),
        ('invalid_contract_status', 'normalized -> Off-Contract', 'warning'),
        ('invalid_quality_label', 'flagged', 'warning')
),
verdicts AS (
    UNPIVOT dq_row_flags ON COLUMNS(* EXCLUDE (row_no, po_line_id)) INTO NAME name VALUE failed
)
SELECT name, count(*) FILTER (failed) AS flagged,
    round_even(1e5 * flagged / count(*), 0) / 1e3 AS pct_of_raw, action, severity
FROM checks LEFT JOIN verdicts USING (name)
GROUP BY name, action, severity
