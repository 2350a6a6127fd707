WITH projected AS (
    SELECT r.line_of_business, accident_year, accident_year + from_age AS payment_year, is_tail,
        paid_to_date,
        (paid_to_date * product(coalesce(ata_factor, 1)) OVER ahead)::DECIMAL(18, 2) AS cumulative_paid
    FROM $chain_ladder_reserve r
    JOIN $development_factors f ON f.line_of_business = r.line_of_business AND f.measure = r.method
        AND f.from_age >= r.age_at_valuation
    WHERE r.method = 'paid' AND r.cdf_to_ultimate IS NOT NULL
    WINDOW ahead AS (PARTITION BY r.line_of_business, accident_year ORDER BY from_age)
)
SELECT line_of_business, accident_year, payment_year, is_tail,
    (cumulative_paid - lag(cumulative_paid, 1, paid_to_date) OVER years)::DECIMAL(18, 2)
        AS expected_payment,
    cumulative_paid
FROM projected
WINDOW years AS (PARTITION BY line_of_business, accident_year ORDER BY payment_year)
