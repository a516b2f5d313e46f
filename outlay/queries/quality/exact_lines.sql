-- uses: clean_ledger
-- The clean lines with their spend as a decimal `amount`, which sums exactly.
SELECT *, line_spend::DECIMAL(18, 2) AS amount, contract_status = 'On-Contract' AS on_contract
FROM clean_ledger
