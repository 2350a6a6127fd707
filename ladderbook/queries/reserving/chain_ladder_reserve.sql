WITH projected AS (
    SELECT p.*, f.measure AS method, f.cdf_to_ultimate,
        if(f.measure = 'paid', paid_to_date, incurred_to_date) * f.cdf_to_ultimate AS unrounded
    FROM $latest_position p
    JOIN $development_factors f
        ON f.line_of_business = p.line_of_business AND f.from_age = p.age_at_valuation
)
SELECT line_of_business, method, accident_year, age_at_valuation, valuation_year, paid_to_date,
    incurred_to_date, (incurred_to_date - paid_to_date)::DECIMAL(18, 2) AS case_reserve,
    cdf_to_ultimate, unrounded::DECIMAL(18, 2) AS ultimate_loss,
    (unrounded - incurred_to_date)::DECIMAL(18, 2) AS ibnr_reserve,
    (unrounded - paid_to_date)::DECIMAL(18, 2) AS total_unpaid
FROM projected
