WITH truth AS $stage_truth
SELECT line_of_business, accident_year, sum(ultimate_loss)::DECIMAL(18, 2) AS true_ultimate_loss,
    count(*) FILTER (is_reported = false) AS true_unreported_claims
FROM (FROM truth UNION ALL SELECT * REPLACE ('All lines' AS line_of_business) FROM truth)
GROUP BY ALL
