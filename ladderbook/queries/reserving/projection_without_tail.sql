-- The chain ladder valued in 2025 over a table named increments: part, accident_year, age, amount.
WITH cumulative AS (
    SELECT g.*, coalesce(sum(i.amount), 0) AS amount
    FROM (
        SELECT DISTINCT part, accident_year, unnest(generate_series(1, 2026 - accident_year)) AS age
        FROM increments
    ) g
    LEFT JOIN increments i
        ON i.part = g.part AND i.accident_year = g.accident_year AND i.age <= g.age
    GROUP BY ALL
),
factors AS (
    SELECT a.part, a.age, coalesce(sum(b.amount)::DOUBLE / nullif(sum(a.amount), 0), 1) AS factor
    FROM cumulative a
    JOIN cumulative b ON b.part = a.part AND b.accident_year = a.accident_year AND b.age = a.age + 1
    GROUP BY ALL
)
SELECT c.*, coalesce(product(f.factor), 1) AS cdf
FROM cumulative c
LEFT JOIN factors f ON f.part = c.part AND f.age >= c.age
WHERE c.age = 2026 - c.accident_year
GROUP BY ALL
