-- uses: dead_records, lead_time_stats, parameter_recommendations, chronic_adjustments, open_documents
-- uses: spreadsheet_reconciliation, free_text_purchases
WITH records (record_set, result) AS (
    SELECT 'dispositions', disposition FROM dead_records
    UNION ALL SELECT 'item_crosswalk', verdict FROM findings WHERE kind = 'DUPLICATE'
    UNION ALL SELECT 'supplier_crosswalk', 'MERGE' FROM findings WHERE kind = 'SUPPLIER_ALIAS'
    UNION ALL SELECT 'conversions', 'added' FROM findings WHERE kind = 'UOM_FACTOR'
    UNION ALL SELECT 'lead_times', if(is_stale, 'stale', 'current')
        FROM lead_time_stats WHERE recommended_days IS NOT NULL
    UNION ALL SELECT 'parameters', if(is_stale, 'stale', 'current') FROM parameter_recommendations
    UNION ALL SELECT 'chronic', root_cause FROM chronic_adjustments
    UNION ALL SELECT 'closures', document_type FROM open_documents WHERE should_close
    UNION ALL SELECT 'spreadsheet', outcome FROM spreadsheet_reconciliation
    UNION ALL SELECT 'free_text', confirmation FROM free_text_purchases
    UNION ALL SELECT 'corrections', kind FROM correction_log WHERE is_valid
)
SELECT record_set, coalesce(result, 'none') AS outcome, count(*) AS row_count FROM records GROUP BY ALL
