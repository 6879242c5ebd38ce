-- uses: error_register, constraint_tests
WITH models (model, layer, row_count) AS (
    SELECT 'item_resolution', 'intermediate', count(*) FROM item_resolution
    UNION ALL SELECT 'correction_log', 'intermediate', count(*) FROM correction_log
    UNION ALL SELECT 'corrected_ledger', 'intermediate', count(*) FROM corrected_ledger
    UNION ALL SELECT 'dead_records', 'audit', count(*) FROM dead_records
    UNION ALL SELECT 'lead_time_stats', 'audit', count(*) FROM lead_time_stats
    UNION ALL SELECT 'parameter_recommendations', 'audit', count(*) FROM parameter_recommendations
    UNION ALL SELECT 'duplicate_items', 'audit', count(*) FROM duplicate_items
    UNION ALL SELECT 'incomplete_items', 'audit', count(*) FROM incomplete_items
    UNION ALL SELECT 'bom_omissions', 'audit', count(*) FROM bom_omissions
    UNION ALL SELECT 'fragmented_suppliers', 'audit', count(*) FROM fragmented_suppliers
    UNION ALL SELECT 'suspect_adjustments', 'audit', count(*) FROM suspect_adjustments
    UNION ALL SELECT 'posting_errors', 'audit', count(*) FROM posting_errors
    UNION ALL SELECT 'duplicate_postings', 'audit', count(*) FROM duplicate_postings
    UNION ALL SELECT 'free_text_purchases', 'audit', count(*) FROM free_text_purchases
    UNION ALL SELECT 'batched_receipts', 'audit', count(*) FROM batched_receipts
    UNION ALL SELECT 'open_documents', 'audit', count(*) FROM open_documents
    UNION ALL SELECT 'monthly_usage', 'mart', count(*) FROM monthly_usage
    UNION ALL SELECT 'weekly_usage', 'mart', count(*) FROM weekly_usage
    UNION ALL SELECT 'item_attributes', 'mart', count(*) FROM item_attributes
    UNION ALL SELECT 'inventory_position', 'mart', count(*) FROM inventory_position
    UNION ALL SELECT 'supplier_performance', 'mart', count(*) FROM supplier_performance
    UNION ALL SELECT 'error_register', 'mart', count(*) FROM error_register
)
SELECT *, (SELECT count(*) FROM constraint_tests WHERE table_name = model AND NOT passed) AS failed_tests
FROM models
