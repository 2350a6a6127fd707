SELECT line_of_business, accident_year,
    (row_number() OVER (cohort ORDER BY incurred_loss DESC, claim_id))::INT AS loss_rank,
    claim_id, incurred_loss,
    incurred_loss::DOUBLE / nullif(sum(incurred_loss) OVER cohort, 0) AS loss_share
FROM (
    SELECT line_of_business, accident_year, claim_id,
        coalesce(sum(incurred_change), 0)::DECIMAL(18, 2) AS incurred_loss
    FROM $stage_transactions
    WHERE claim_id IS NOT NULL AND line_of_business IS NOT NULL AND accident_year IS NOT NULL
    GROUP BY ALL
)
WINDOW cohort AS (PARTITION BY line_of_business, accident_year)
QUALIFY loss_rank <= 10
