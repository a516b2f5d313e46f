-- uses: tiered_lines
-- Lines with a country, each beside the figures of its peers among those lines.
SELECT *,
    quantile_cont(unit_price, 0.5) OVER peers AS middle,
    quantile_cont(unit_price, 0.25) OVER peers AS keen,
    median(if(on_contract, unit_price, NULL)) OVER peers AS contracted,
    count(DISTINCT supplier_id) OVER peers AS sellers,
    count(*) OVER peers >= 20 AND sellers >= 2 AS comparable
FROM tiered_lines
WHERE supplier_country IS NOT NULL
WINDOW peers AS (PARTITION BY item, region_tier)
