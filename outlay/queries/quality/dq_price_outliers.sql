-- uses: typed_rows
WITH centred AS (
    SELECT row_no, po_line_id, item, unit_price,
        median(unit_price) OVER (PARTITION BY item) AS item_median
    FROM typed_rows
    WHERE item IS NOT NULL AND unit_price IS NOT NULL
),
spread AS (
    SELECT *, median(abs(unit_price - item_median)) OVER (PARTITION BY item) AS item_mad
    FROM centred
)
SELECT *, 0.6745 * abs(unit_price - item_median) / nullif(item_mad, 0) AS robust_z
FROM spread
WHERE unit_price > 0 AND (unit_price > 4 * item_median OR robust_z > 8)
