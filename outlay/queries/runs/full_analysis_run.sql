-- uses: dq_summary, spend_analysis_run, spend_concentration_kpis, price_benchmark_run
-- uses: contract_compliance_run, supplier_scorecard_run, supplier_risk_run, savings_run
-- uses: recommendation_run, negotiation_run, scenario_run
SELECT 'data_quality' AS section, * FROM (SELECT COLUMNS(*)::DOUBLE FROM dq_summary)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'spend' AS section, * FROM (SELECT COLUMNS(*)::DOUBLE FROM spend_analysis_run)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'spend' AS section, * FROM (SELECT COLUMNS(*)::DOUBLE FROM spend_concentration_kpis)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'benchmarking' AS section, * FROM (SELECT COLUMNS(*)::DOUBLE FROM price_benchmark_run)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'compliance' AS section, * FROM (SELECT COLUMNS(*)::DOUBLE FROM contract_compliance_run)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'scorecard' AS section, * FROM (SELECT COLUMNS(*)::DOUBLE FROM supplier_scorecard_run)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'risk' AS section, * FROM (SELECT COLUMNS(*)::DOUBLE FROM supplier_risk_run)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'savings' AS section, * FROM (SELECT COLUMNS(*)::DOUBLE FROM savings_run)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'recommendations' AS section, * FROM (SELECT COLUMNS(*)::DOUBLE FROM recommendation_run)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'negotiation' AS section, * FROM (SELECT COLUMNS(*)::DOUBLE FROM negotiation_run)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'scenarios' AS section, * FROM (SELECT COLUMNS(*)::DOUBLE FROM scenario_run)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
