-- The chain ladder over a ledger whose line is replaced by line and state, joined by a separator.
WITH located AS (
    SELECT t.* REPLACE (t.line_of_business || chr(31) || c.state AS line_of_business)
    FROM claim_transactions t
    JOIN $latest_claims c USING (claim_id)
    WHERE t.line_of_business IS NOT NULL AND c.state IS NOT NULL
)
SELECT split_part(line_of_business, chr(31), 1) AS line_of_business,
    split_part(line_of_business, chr(31), 2) AS state, method, accident_year, paid_to_date,
    incurred_to_date, cdf_to_ultimate, ultimate_loss, ibnr_reserve, total_unpaid
FROM (WITH claim_transactions AS (FROM located) SELECT * FROM $chain_ladder_reserve)
WHERE contains(line_of_business, chr(31))
