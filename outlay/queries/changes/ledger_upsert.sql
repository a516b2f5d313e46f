WITH versions AS (
    SELECT * EXCLUDE (loaded_at) FROM po_lines
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at) FROM po_line_changes
)
SELECT * EXCLUDE (row_no, change_no, cancelled),
    CASE
        WHEN change_no IS NULL THEN 'ledger'
        WHEN po_line_id IN (SELECT po_line_id FROM po_lines) THEN 'updated'
        ELSE 'inserted'
    END AS origin,
    change_no
FROM versions
QUALIFY row_number() OVER (PARTITION BY po_line_id ORDER BY change_no DESC NULLS LAST, row_no) = 1
    AND cancelled IS NOT TRUE
