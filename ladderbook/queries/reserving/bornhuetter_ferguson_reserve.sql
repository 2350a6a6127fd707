WITH earned AS $stage_premiums,
inputs AS (
    SELECT line_of_business, method, accident_year,
        (
            SELECT coalesce(sum(e.earned_premium), 0) FROM earned e
            WHERE e.earned_year = r.accident_year
                AND r.line_of_business IN (e.line_of_business, 'All lines')
        )::DECIMAL(18, 2) AS earned_premium,
        paid_to_date, incurred_to_date, cdf_to_ultimate
    FROM $chain_ladder_reserve r
),
projected AS (
    SELECT *, if(method = 'paid', paid_to_date, incurred_to_date)
        + earned_premium::DOUBLE * 0.65 * (1 - 1 / nullif(cdf_to_ultimate, 0)) AS unrounded
    FROM inputs
)
SELECT * EXCLUDE (unrounded), unrounded::DECIMAL(18, 2) AS ultimate_loss,
    (unrounded - incurred_to_date)::DECIMAL(18, 2) AS ibnr_reserve,
    (unrounded - paid_to_date)::DECIMAL(18, 2) AS total_unpaid
FROM projected
