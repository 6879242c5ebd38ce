-- uses: error_register, backflush_gap
WITH items AS (
    SELECT is_dead,
        item_number IN (SELECT record_id FROM flagged_records WHERE error_no IN (2, 3)) AS stale,
        item_number IN (SELECT record_id FROM flagged_records WHERE error_no BETWEEN 2 AND 6) AS faulty,
        item_number IN (
            SELECT item_number FROM duplicate_items
            UNION SELECT subject FROM findings WHERE kind = 'UNRECORDED'
            UNION SELECT target FROM findings WHERE kind = 'FREE_TEXT' AND verdict = 'confirmed'
        ) AS history
    FROM item_resolution
), counted AS (
    SELECT 'item_master' AS scope, count(*) AS row_count, count(*) FILTER (is_dead OR faulty) AS error_rows
        FROM items
    UNION ALL SELECT 'live_stale', count(*), count(*) FILTER (stale) FROM items WHERE NOT is_dead
    UNION ALL SELECT 'live_any', count(*), count(*) FILTER (faulty) FROM items WHERE NOT is_dead
    UNION ALL SELECT 'live_history', count(*), count(*) FILTER (history) FROM items WHERE NOT is_dead
    UNION ALL SELECT 'inventory_transactions', count(*), count(*) FILTER (
        txn_id IN (SELECT txn_id FROM suspect_adjustments UNION SELECT txn_id FROM posting_errors)
    ) FROM postings
    UNION ALL SELECT 'purchase_orders', count(*),
        count(*) FILTER (is_generic OR status = 'OPEN' OR b.po_id IS NOT NULL)
        FROM purchase_lines LEFT JOIN batched_receipts b USING (po_id, line)
    UNION ALL SELECT erp_table, rows_in_scope, rows_flagged FROM error_register
        WHERE erp_table IN ('bill_of_materials', 'supplier_master', 'production_orders')
    UNION ALL SELECT 'jobs_2025', count(*),
        count(*) FILTER (order_id IN (SELECT order_id FROM backflush_gap WHERE unrecorded_qty > 0))
        FROM production_orders WHERE year(due_date) = 2025
)
SELECT *, error_rows / nullif(row_count, 0) AS error_share FROM counted
