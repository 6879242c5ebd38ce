-- uses: flagged_records
WITH scopes AS (
    SELECT 1 AS error_no, 'item_master' AS erp_table, count(*) AS rows_in_scope FROM item_master
    UNION ALL SELECT unnest([2, 3, 4, 5, 6]), 'item_master', count(*) FROM live_records
    UNION ALL SELECT 7, 'bill_of_materials', count(*) + (SELECT count(*) FROM bom_omissions)
        FROM bill_of_materials
    UNION ALL SELECT 8, 'supplier_master', count(*) FROM supplier_master
    UNION ALL SELECT unnest([9, 10, 11, 12]), 'inventory_transactions', count(*) FROM postings
    UNION ALL SELECT 13, 'inventory_transactions', count(*) FROM postings WHERE type = 'ADJUST'
    UNION ALL SELECT unnest([14, 15, 16]), 'purchase_orders', count(*) FROM purchase_orders
)
SELECT error_no, erp_table,
    if(error_no = 5,
        (SELECT count(DISTINCT canonical_item_number) FROM incomplete_items WHERE uom_mismatch),
        (SELECT count(*) FROM flagged_records f WHERE f.error_no = scopes.error_no)) AS rows_flagged,
    rows_in_scope
FROM scopes
UNION ALL
SELECT 16, 'production_orders', count(*) FILTER (status = 'OPEN' AND due_date < '2025-12-31'), count(*)
FROM production_orders
