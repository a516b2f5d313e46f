-- uses: dq_row_flags
SELECT count(*) AS raw_rows,
    count(*) FILTER (NOT removed) AS clean_rows,
    count(*) FILTER (removed) AS rows_removed,
    count(*) FILTER (invalid_contract_status AND NOT removed) AS rows_repaired,
    round_even(1e4 * clean_rows / nullif(raw_rows, 0), 0) / 100 AS dq_score
FROM dq_row_flags
