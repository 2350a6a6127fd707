WITH whole_ledger AS (FROM claim_transactions),
estimates AS (
    SELECT r.*
    FROM (SELECT DISTINCT transaction_year AS year_end FROM whole_ledger) y,
        LATERAL (
            WITH claim_transactions AS (FROM whole_ledger w WHERE w.transaction_year <= y.year_end)
            SELECT * FROM $chain_ladder_reserve
        ) r
)
SELECT a.valuation_year, a.line_of_business, a.method, a.accident_year, a.paid_to_date,
    a.ultimate_loss, a.total_unpaid,
    (a.ultimate_loss - b.ultimate_loss)::DECIMAL(18, 2) AS ultimate_change
FROM estimates a
LEFT JOIN estimates b ON b.valuation_year = a.valuation_year - 1
    AND b.line_of_business = a.line_of_business AND b.method = a.method
    AND b.accident_year = a.accident_year
