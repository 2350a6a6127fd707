WITH trimmed AS (
    SELECT feed_id, batch_date, transaction_id, claim_id, trim(transaction_date, ' ') AS day,
        translate(trim(transaction_type, ' '), 'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS kind,
        trim(paid_amount, ' ') AS paid, trim(case_reserve_change, ' ') AS reserved,
        trim(accident_year, ' ') AS origin, trim(line_of_business, ' ') AS line
    FROM ledger_feed
),
typed AS (
    SELECT feed_id, transaction_id, claim_id,
        CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '1900'
            THEN try_cast(day AS DATE) END AS transaction_date,
        CASE WHEN kind IN ('OPEN', 'PAYMENT', 'CLOSE', 'REOPEN') THEN kind END AS transaction_type,
        CASE WHEN regexp_full_match(paid, '-?\d{1,12}(\.\d\d?)?')
            THEN try_cast(paid AS DECIMAL(18, 2)) END AS paid_amount,
        CASE WHEN regexp_full_match(reserved, '-?\d{1,12}(\.\d\d?)?')
            THEN try_cast(reserved AS DECIMAL(18, 2)) END AS case_reserve_change,
        CASE WHEN regexp_full_match(origin, '\d{4}')
                AND try_cast(origin AS INT) BETWEEN 1900 AND year(batch_date)
            THEN try_cast(origin AS INT) END AS accident_year,
        CASE WHEN line IN $accepted_lines THEN line END AS line_of_business
    FROM trimmed
)
SELECT *,
    CASE
        WHEN transaction_id IS NULL THEN 'transaction_id'
        WHEN claim_id IS NULL THEN 'claim_id'
        WHEN transaction_date IS NULL THEN 'transaction_date'
        WHEN transaction_type IS NULL THEN 'transaction_type'
        WHEN paid_amount IS NULL THEN 'paid_amount'
        WHEN case_reserve_change IS NULL THEN 'case_reserve_change'
        WHEN accident_year IS NULL THEN 'accident_year'
        WHEN line_of_business IS NULL THEN 'line_of_business'
    END AS reject_reason
FROM typed
