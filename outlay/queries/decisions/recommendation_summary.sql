-- uses: supplier_recommendations
SELECT recommendation, count(*) AS suppliers, sum(spend) AS spend,
    sum(savings_base) AS modeled_savings_base
FROM supplier_recommendations
GROUP BY recommendation
