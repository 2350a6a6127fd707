WITH path AS (
    FROM $case_reserve_path JOIN $payment_schedule USING (claim_id, payment_no, amount_cents)
),
payable AS (
    SELECT f.*, opening_reserve_cents,
        round_even(reopen_loss_cents * adequacy, 0)::BIGINT AS second_reserve
    FROM claim_facts f
    JOIN path USING (claim_id)
    WHERE payment_no = 1
),
events AS (
    SELECT claim_id, 1 AS phase, 0 AS step, report_date AS day, 'OPEN' AS kind, 0 AS paid,
        opening_reserve_cents AS reserved
    FROM payable
    UNION ALL
    SELECT claim_id, 2, payment_no, payment_date, if(is_last, 'CLOSE', 'PAYMENT'), amount_cents,
        reserve_change_cents
    FROM path
    UNION ALL
    SELECT claim_id, 3, 0, reopen_date, 'REOPEN', 0, second_reserve
    FROM payable
    WHERE reopen_date IS NOT NULL AND reopen_loss_cents IS NOT NULL
    UNION ALL
    SELECT claim_id, 4, 0, reclose_date, 'CLOSE', reopen_loss_cents, -second_reserve
    FROM payable
    WHERE reopen_date IS NOT NULL AND reopen_loss_cents IS NOT NULL AND reclose_date IS NOT NULL
)
SELECT transaction_id, claim_id, day AS transaction_date, year(day)::INT AS transaction_year,
    kind AS transaction_type, (paid * 0.01)::DECIMAL(18, 2) AS paid_amount,
    (reserved * 0.01)::DECIMAL(18, 2) AS case_reserve_change, accident_year, line_of_business
FROM (SELECT *, row_number() OVER (ORDER BY claim_id, phase, step) AS transaction_id FROM events)
JOIN $enrich_claims USING (claim_id)
WHERE day <= DATE '2025-12-31'
