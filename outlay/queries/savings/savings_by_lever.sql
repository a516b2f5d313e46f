-- uses: savings_register
SELECT lever, count(*) AS opportunities, sum(current_spend) AS current_spend,
    sum(gross_gap) AS gross_gap, sum(savings_conservative) AS savings_conservative,
    sum(savings_base) AS savings_base, sum(savings_aggressive) AS savings_aggressive
FROM savings_register
GROUP BY lever
