-- uses: savings_by_lever
WITH bars AS (
    SELECT lever IS NULL AS is_total, coalesce(lever, 'total') AS lever,
        coalesce(sum(gross_gap), 0) AS gross_gap,
        coalesce(sum(savings_conservative), 0) AS step_conservative,
        coalesce(sum(savings_base - savings_conservative), 0) AS step_base,
        coalesce(sum(savings_aggressive - savings_base), 0) AS step_aggressive
    FROM savings_by_lever
    GROUP BY ROLLUP (savings_by_lever.lever)
)
SELECT row_number() OVER so_far AS position, lever, gross_gap,
    sum(if(is_total, 0, gross_gap)) OVER so_far AS running_gap,
    step_conservative, step_base, step_aggressive
FROM bars
WINDOW so_far AS (ORDER BY is_total, gross_gap DESC, lever)
