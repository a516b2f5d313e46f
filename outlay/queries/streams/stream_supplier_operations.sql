-- uses: typed_rows, stream_ledger_intake
WITH deliveries AS (
    SELECT supplier_id, delivery_date, promised_date, quality_outcome, unnest([0, 1, 2]) AS ahead
    FROM typed_rows
    WHERE row_no IN (SELECT row_no FROM stream_ledger_intake WHERE status = 'accepted')
        AND promised_date IS NOT NULL AND delivery_date IS NOT NULL
)
SELECT supplier_id, strftime(delivery_date + to_months(ahead), '%Y-%m') AS end_month,
    count(*) AS lines,
    count(*) FILTER (delivery_date > promised_date) / lines AS late_rate,
    count(*) FILTER (quality_outcome IN ('MAJOR_DEFECT', 'REJECTED')) / lines AS defect_rate,
    late_rate > 0.25 AS chronically_late,
    defect_rate > 0.05 AS high_defect
FROM deliveries
GROUP BY supplier_id, end_month
