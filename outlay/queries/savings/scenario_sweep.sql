-- uses: scenario_results
SELECT * EXCLUDE (is_standard, levers, capture_rate, premium_threshold)
FROM scenario_results
WHERE NOT is_standard
