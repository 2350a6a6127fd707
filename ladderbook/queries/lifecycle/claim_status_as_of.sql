SELECT claim_id, f.policy_id, accident_date, report_date, accident_year, line_of_business, state,
    CASE
        WHEN (year(settle_date) <= 2025) IS NOT TRUE THEN 'Open'
        WHEN year(reopen_date) <= 2025 AND (year(reclose_date) <= 2025) IS NOT TRUE THEN 'Reopened'
        ELSE 'Closed'
    END AS status,
    CASE
        WHEN status <> 'Closed' THEN NULL
        WHEN year(reclose_date) <= 2025 THEN reclose_date
        ELSE settle_date
    END AS closed_date
FROM claim_facts f
JOIN $enrich_claims USING (claim_id)
WHERE year(report_date) <= 2025
