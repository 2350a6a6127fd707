WITH remaining AS (
    SELECT claim_id, payment_no, amount_cents, base_loss_cents, adequacy,
        round_even(base_loss_cents * adequacy, 0)::BIGINT AS opening_reserve_cents,
        (base_loss_cents - sum(amount_cents) OVER (PARTITION BY claim_id ORDER BY payment_no))
            ::BIGINT AS remaining_cents
    FROM $payment_schedule
    JOIN claim_facts USING (claim_id)
),
reserves AS (
    SELECT * EXCLUDE (base_loss_cents, adequacy),
        CASE
            WHEN base_loss_cents = 0 THEN 0
            ELSE round_even(remaining_cents * pow(adequacy, remaining_cents / base_loss_cents), 0)
        END::BIGINT AS reserve_cents
    FROM remaining
)
SELECT *, reserve_cents - lag(reserve_cents, 1, opening_reserve_cents)
    OVER (PARTITION BY claim_id ORDER BY payment_no) AS reserve_change_cents
FROM reserves
