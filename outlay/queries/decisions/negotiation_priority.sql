-- uses: supplier_features
WITH counted AS (
    SELECT *, coalesce(primary_cat_n_suppliers, 1) AS rivals FROM supplier_features
),
assessed AS (
    SELECT supplier_id, savings_base, spend, 1 - on_contract_rate AS off_contract_share,
        100 - spi AS performance_gap,
        (off_contract_share + coalesce((rivals - min(rivals) OVER ())
            / nullif(max(rivals) OVER () - min(rivals) OVER (), 0), 0))
            / if(max_category_share >= 0.40, 4, 2) AS negotiability
    FROM counted
),
scaled AS (
    SELECT supplier_id, off_contract_share, performance_gap, negotiability,
        coalesce((savings_base - min(savings_base) OVER ())
            / nullif(max(savings_base) OVER () - min(savings_base) OVER (), 0), 0) AS c_savings,
        coalesce((spend - min(spend) OVER ())
            / nullif(max(spend) OVER () - min(spend) OVER (), 0), 0) AS c_spend,
        coalesce((performance_gap - min(performance_gap) OVER ())
            / nullif(max(performance_gap) OVER () - min(performance_gap) OVER (), 0), 0)
                AS c_perfgap,
        coalesce((negotiability - min(negotiability) OVER ())
            / nullif(max(negotiability) OVER () - min(negotiability) OVER (), 0), 0)
            AS c_negotiability
    FROM assessed
),
weighted AS (
    SELECT *, round_even(100 * (40 * c_savings + 25 * c_spend + 20 * c_perfgap
        + 15 * c_negotiability), 0) / 100 AS priority_score
    FROM scaled
)
SELECT *, row_number() OVER (ORDER BY priority_score DESC, supplier_id) AS priority_rank
FROM weighted
