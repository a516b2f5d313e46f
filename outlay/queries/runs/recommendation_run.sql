-- uses: supplier_recommendations
SELECT count(*) FILTER (recommendation = 'RETAIN') AS n_retain,
    count(*) FILTER (recommendation = 'NEGOTIATE') AS n_negotiate,
    count(*) FILTER (recommendation = 'CONSOLIDATE') AS n_consolidate,
    count(*) FILTER (recommendation = 'REPLACE') AS n_replace,
    count(*) FILTER (recommendation = 'MONITOR') AS n_monitor,
    coalesce(sum(spend) FILTER (recommendation = 'REPLACE'), 0) AS spend_flagged_replace,
    coalesce(sum(spend) FILTER (recommendation = 'NEGOTIATE'), 0) AS spend_flagged_negotiate,
    coalesce(sum(savings_base) FILTER (recommendation = 'NEGOTIATE'), 0) AS savings_in_negotiate
FROM supplier_recommendations
