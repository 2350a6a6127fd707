SELECT * REPLACE (
    earned_year::INT AS earned_year,
    earned_days::INT AS earned_days,
    earned_premium::DECIMAL(18, 2) AS earned_premium,
    make_timestamp(epoch_us(created_at)) AS created_at
)
FROM premiums
