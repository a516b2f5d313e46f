-- uses: scenario_results
SELECT * EXCLUDE (is_standard),
    CASE scenario
        WHEN 'CONSERVATIVE' THEN 'Little can go wrong: every supplier stays, and only plain '
            || 'overpricing and off-contract buying are challenged.'
        WHEN 'BASE' THEN 'Moderate risk: volume moves to fewer suppliers, which takes tenders '
            || 'and the support of the business units.'
        ELSE 'Most at stake: hard price targets and later payment can strain suppliers and '
            || 'put supply at risk.'
    END AS risk_tradeoff
FROM scenario_results
WHERE is_standard
