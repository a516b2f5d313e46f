-- uses: exact_lines, maverick_lines
SELECT exact_lines.*, if(on_contract, amount, 0) AS covered,
    coalesce(maverick_premium_value, 0) AS premium
FROM exact_lines LEFT JOIN maverick_lines USING (po_line_id)
