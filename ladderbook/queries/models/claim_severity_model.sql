WITH sizes AS (
    SELECT line_of_business, ln(paid_to_date) AS y, accident_year - 2025 AS x
    FROM $latest_claims
    JOIN $claim_balances USING (claim_id)
    WHERE claim_status = 'Closed' AND paid_to_date > 0
),
lines AS (
    SELECT line_of_business, count(*) AS claim_count, regr_intercept(y, x) AS mu,
        regr_slope(y, x) AS trend
    FROM sizes
    GROUP BY line_of_business
    HAVING count(*) >= 10 AND count(DISTINCT x) >= 2
)
SELECT *, exp(mu + sigma * sigma / 2) AS expected_severity
FROM (
    SELECT lines.*, sqrt(avg(pow(y - mu - trend * x, 2))) AS sigma
    FROM lines
    JOIN sizes USING (line_of_business)
    GROUP BY ALL
)
