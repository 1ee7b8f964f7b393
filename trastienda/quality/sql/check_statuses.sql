-- The quality report over complete layers, without its free text.
SELECT unnest(['bronze', 'silver']) AS layer, table_name, 'exists' AS check_name, 'PASS' AS status
FROM source_row_counts
UNION ALL SELECT 'gold', table_name, 'exists', 'PASS' FROM gold_layer_build
UNION ALL SELECT layer, table_name, check_name, status FROM check_row_counts
UNION ALL SELECT 'gold', table_name, check_name, status FROM check_referential
UNION ALL SELECT 'gold', table_name, check_name, status FROM check_business_rules
