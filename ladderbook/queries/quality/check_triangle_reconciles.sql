WITH diagonal AS (
    SELECT measure, sum(cumulative_amount)::DECIMAL(18, 2) AS triangle_total
    FROM $loss_triangle
    WHERE line_of_business = 'All lines' AND is_latest_diagonal
    GROUP BY measure
),
booked AS (
    SELECT measure, sum(amount)::DECIMAL(18, 2) AS transaction_total
    FROM $stack_measures
    GROUP BY measure
)
SELECT measure, triangle_total, transaction_total
FROM diagonal
FULL JOIN booked USING (measure)
WHERE triangle_total IS DISTINCT FROM transaction_total
