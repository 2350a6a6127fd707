-- What compaction must leave unchanged.
SELECT earned_year, count(*) AS row_count, count(DISTINCT policy_id) AS policy_count,
    coalesce(sum(earned_premium), 0)::DECIMAL(18, 2) AS earned_premium
FROM $stage_premiums
GROUP BY earned_year
