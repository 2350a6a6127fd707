WITH entries AS (
    SELECT *, unnest(payment_plan) AS entry, generate_subscripts(payment_plan, 1) AS position
    FROM claim_facts
    WHERE settle_date >= report_date AND base_loss_cents >= 0 AND adequacy > 0
),
shares AS (
    SELECT *,
        row_number() OVER (PARTITION BY claim_id ORDER BY entry.fraction, position) AS payment_no,
        payment_no = count(*) OVER (PARTITION BY claim_id) AS is_last,
        base_loss_cents::HUGEINT * entry.weight // sum(entry.weight) OVER (PARTITION BY claim_id)
            AS share
    FROM entries
    WHERE entry.weight > 0 AND entry.fraction >= 0 AND entry.fraction < 1
)
SELECT claim_id, payment_no::INT AS payment_no,
    if(is_last, settle_date, report_date + floor(entry.fraction * (settle_date - report_date))::INT)
        AS payment_date,
    if(is_last, base_loss_cents - sum(if(is_last, 0, share)) OVER (PARTITION BY claim_id), share)
        ::BIGINT AS amount_cents,
    is_last
FROM shares
