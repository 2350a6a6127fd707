WITH kept_policies AS (FROM $graded_policies WHERE outcome = 'kept'),
kept_premiums AS (FROM $graded_premiums WHERE outcome = 'kept'),
kept_claims AS (FROM $graded_claims WHERE outcome = 'kept'),
kept_transactions AS (FROM $graded_transactions WHERE outcome = 'kept'),
kept_truth AS (FROM $graded_truth WHERE outcome = 'kept')
FROM (
    WITH policies AS (FROM kept_policies),
    premiums AS (FROM kept_premiums),
    claims AS (FROM kept_claims),
    claim_transactions AS (FROM kept_transactions),
    claims_truth AS (FROM kept_truth),
    failed AS (FROM $quality_report WHERE NOT passed)
    SELECT line_of_business, method, accident_year, paid_to_date, incurred_to_date, ultimate_loss,
        ibnr_reserve, total_unpaid, (SELECT count(*) FROM failed)::INT AS failed_checks,
        NOT EXISTS (FROM failed) AS released
    FROM $chain_ladder_reserve
)
