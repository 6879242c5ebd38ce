-- Every record that an audit rule flags, with its severity where the error has one.
-- uses: dead_records, item_cost_causes, bom_omissions, fragmented_suppliers, suspect_adjustments
-- uses: duplicate_postings, free_text_purchases, batched_receipts, open_documents
SELECT 1 AS error_no, item_number AS record_id, 0::DOUBLE AS severity FROM dead_records
UNION ALL SELECT 2, item_number, gap_days FROM lead_time_stats WHERE is_stale
UNION ALL SELECT 3, item_number, abs(gap_units) FROM parameter_recommendations WHERE is_stale
UNION ALL SELECT 4, item_number, 0 FROM duplicate_items
UNION ALL SELECT 5, item_number, 0 FROM incomplete_items WHERE uom_mismatch
UNION ALL SELECT 6, item_number, 0 FROM incomplete_items
    WHERE missing_cost OR missing_reorder_point OR missing_supplier
UNION ALL SELECT 7, product_number || '/' || component_item, coalesce(write_off_count, 0)
    FROM bom_omissions LEFT JOIN chronic_adjustments ON item_number = component_item
UNION ALL SELECT 8, supplier_id, 0 FROM fragmented_suppliers
UNION ALL SELECT 9, txn_id, write_off_count
    FROM suspect_adjustments JOIN chronic_adjustments USING (item_number) WHERE is_unrecorded
UNION ALL SELECT 10, txn_id, 0 FROM posting_errors WHERE kind = 'wrong_item'
UNION ALL SELECT 11, txn_id, 0 FROM posting_errors WHERE kind = 'quantity'
UNION ALL SELECT 12, txn_id, 0 FROM duplicate_postings WHERE is_confirmed
UNION ALL SELECT 13, txn_id, 0 FROM suspect_adjustments WHERE is_catch_all
UNION ALL SELECT 14, po_id || '/' || line, 0 FROM free_text_purchases
UNION ALL SELECT 15, po_id || '/' || line, 0 FROM batched_receipts
UNION ALL SELECT 16, document_id || '/' || line, DATE '2025-12-31' - document_date
    FROM open_documents WHERE document_type = 'PO'
