-- uses: inventory_position, supplier_performance, weekly_usage
WITH keys (table_name, column_name, vals) AS (
    SELECT 'item_master', 'item_number', list(item_number) FROM item_master
    UNION ALL SELECT 'supplier_master', 'supplier_id', list(supplier_id) FROM supplier_master
    UNION ALL SELECT 'inventory_transactions', 'txn_id', list(txn_id) FROM inventory_transactions
    UNION ALL SELECT 'production_orders', 'order_id', list(order_id) FROM production_orders
    UNION ALL SELECT 'cycle_counts', 'count_id', list(count_id) FROM cycle_counts
    UNION ALL SELECT 'item_attributes', 'canonical_item_number', list(canonical_item_number)
        FROM item_attributes
    UNION ALL SELECT 'inventory_position', 'canonical_item_number', list(canonical_item_number)
        FROM inventory_position
    UNION ALL SELECT 'supplier_performance', 'supplier_id', list(supplier_id) FROM supplier_performance
), repeated AS (
    SELECT table_name, val FROM (SELECT table_name, unnest(vals) AS val FROM keys)
    GROUP BY ALL HAVING count(val) > 1
), results (table_name, column_name, test_name, violations) AS (
    SELECT table_name, column_name, 'not_null', coalesce(len(vals) - list_count(vals), 0) FROM keys
    UNION ALL SELECT table_name, column_name, 'unique', count(val)
        FROM keys LEFT JOIN repeated USING (table_name) GROUP BY 1, 2
    UNION ALL SELECT 'item_master', 'master_lead_time_days', 'not_null', count(*)
        FROM item_master WHERE master_lead_time_days IS NULL
    UNION ALL SELECT 'purchase_orders', 'po_id', 'not_null', count(*) FROM purchase_orders WHERE po_id IS NULL
    UNION ALL SELECT 'weekly_usage', 'canonical_item_number', 'not_null', count(*)
        FROM weekly_usage WHERE canonical_item_number IS NULL
    UNION ALL SELECT 'weekly_usage', 'units', 'not_null', count(*) FROM weekly_usage WHERE units IS NULL
    UNION ALL SELECT 'monthly_usage', 'canonical_item_number', 'not_null', count(*)
        FROM monthly_usage WHERE canonical_item_number IS NULL
    UNION ALL SELECT 'inventory_transactions', 'type', 'accepted', count(*)
        FROM inventory_transactions WHERE type NOT IN ('ISSUE', 'BACKFLUSH', 'RECEIPT', 'ADJUST')
    UNION ALL SELECT 'purchase_orders', 'status', 'accepted', count(*)
        FROM purchase_orders WHERE status NOT IN ('OPEN', 'CLOSED')
    UNION ALL SELECT 'item_attributes', 'abc', 'accepted', count(*)
        FROM item_attributes WHERE abc NOT IN ('A', 'B', 'C')
    UNION ALL SELECT 'item_attributes', 'segment', 'accepted', count(*)
        FROM item_attributes WHERE segment NOT IN ('smooth', 'erratic', 'lumpy', 'intermittent')
    UNION ALL SELECT 'weekly_usage', 'canonical_item_number', 'references', count(*)
        FROM weekly_usage ANTI JOIN item_attributes USING (canonical_item_number)
)
SELECT *, violations = 0 AS passed FROM results
