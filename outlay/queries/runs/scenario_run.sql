-- uses: scenario_optimization
SELECT max(cost_savings_period) FILTER (scenario = 'CONSERVATIVE') AS conservative_period,
    max(cost_savings_period) FILTER (scenario = 'BASE') AS base_period,
    max(cost_savings_period) FILTER (scenario = 'AGGRESSIVE') AS aggressive_period,
    max(total_annual_value) FILTER (scenario = 'BASE') AS base_total_annual_value,
    max(total_annual_value) FILTER (scenario = 'AGGRESSIVE') AS aggressive_total_annual_value
FROM scenario_optimization
