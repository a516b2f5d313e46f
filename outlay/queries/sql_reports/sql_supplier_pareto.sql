-- uses: exact_lines
WITH spellings AS (
    SELECT supplier_id, supplier_name, sum(amount) AS held FROM exact_lines GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT sum(held) FROM spellings AS other WHERE other.held >= own.held) AS reached,
        (SELECT nullif(sum(held), 0) FROM spellings) AS whole
    FROM spellings AS own
)
SELECT row_number() OVER (ORDER BY held DESC, supplier_id, supplier_name) AS rnk,
    supplier_id, supplier_name, round(held)::DOUBLE AS spend,
    round(1e4 * reached / whole) / 100 AS cumulative_pct,
    if(reached <= 0.8 * whole, 1, 0) AS within_top_80pct
FROM compared
