-- uses: clean_ledger
WITH halves AS (
    SELECT *, (epoch(order_date) <= median(epoch(order_date)) OVER ()) IS TRUE AS early
    FROM clean_ledger
)
SELECT supplier_id, count(*) FILTER (early) AS early_lines,
    count(*) FILTER (NOT early) AS later_lines,
    if(early_lines < 10 OR later_lines < 10, 0,
        avg(is_defect::INT) FILTER (NOT early) - avg(is_defect::INT) FILTER (early)) AS d_defect,
    if(early_lines < 10 OR later_lines < 10, 0,
        coalesce(avg(delay_days) FILTER (NOT early) - avg(delay_days) FILTER (early), 0)) AS d_delay
FROM halves
GROUP BY supplier_id
