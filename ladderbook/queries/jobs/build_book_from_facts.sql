WITH payable AS (FROM claim_facts WHERE claim_id IN (SELECT claim_id FROM $payment_schedule))
SELECT table_name, folder_year, count(*) AS row_count, sum(amount)::DECIMAL(18, 2) AS money_total
FROM (
    WITH claim_facts AS (FROM payable)
    SELECT 'policies' AS table_name, NULL::INT AS folder_year, annual_premium AS amount
    FROM $exposure_window
    UNION ALL SELECT 'premiums', earned_year, earned_premium FROM $earned_premium
    UNION ALL SELECT 'claims', accident_year, NULL FROM $claim_status_as_of
    UNION ALL SELECT 'claim_transactions', transaction_year, paid_amount FROM $claim_ledger
    UNION ALL SELECT 'claims_truth', accident_year, ultimate_loss FROM $claim_outcomes
)
GROUP BY ALL
