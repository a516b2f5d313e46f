-- uses: item_source_concentration
SELECT row_number() OVER (ORDER BY spend DESC, item) AS position, *
FROM item_source_concentration
WHERE single_source_flag OR dual_source_flag
