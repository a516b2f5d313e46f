-- uses: exact_lines
SELECT exact_lines.*, coalesce(region_tier, 'HighCost') AS region_tier
FROM exact_lines LEFT JOIN region_tiers USING (supplier_country)
WHERE item IS NOT NULL
