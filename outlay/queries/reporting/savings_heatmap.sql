-- uses: savings_register
WITH leaders AS (
    SELECT supplier_name, sum(gross_gap) AS supplier_gap,
        row_number() OVER (ORDER BY supplier_gap DESC, supplier_name) AS supplier_rank
    FROM savings_register
    GROUP BY supplier_name
    QUALIFY supplier_rank <= 18
),
grid AS (
    SELECT *, unnest((
        SELECT list(DISTINCT category) FROM savings_register SEMI JOIN leaders USING (supplier_name)
    )) AS category
    FROM leaders
)
SELECT supplier_name, category, supplier_rank, supplier_gap,
    coalesce(sum(gross_gap), 0) AS gross_gap
FROM grid LEFT JOIN savings_register USING (supplier_name, category)
GROUP BY ALL
