SELECT 'staging' AS layer, check_name || '_' || table_name || '_' || column_name AS check_name,
    failures, passed
FROM $staging_quality_report
UNION ALL
SELECT 'marts', * FROM $mart_quality_report
