-- uses: located_lever_gaps
SELECT lever, round(gap)::DOUBLE AS gross_gap, round(gap * 0.5)::DOUBLE AS modeled_base
FROM located_lever_gaps
