-- uses: item_costs, record_totals, incomplete_items, open_documents
WITH items AS (
    SELECT m.*, is_dead, unit_cost, coalesce(balance, 0) AS stock
    FROM item_master m
    JOIN item_resolution USING (item_number)
    JOIN item_costs USING (item_number)
    LEFT JOIN record_totals USING (item_number)
)
SELECT 'dead_with_point' AS measure, count(*) AS row_count, coalesce(sum(reorder_point * unit_cost), 0) AS amount
    FROM items WHERE is_dead AND reorder_point IS NOT NULL
UNION ALL SELECT 'dead_purchases', count(*), coalesce(sum(qty_ordered * unit_price), 0)
    FROM purchase_orders JOIN items USING (item_number) WHERE is_dead
UNION ALL SELECT 'blank_cost', count(*), coalesce(sum(greatest(stock, 0) * unit_cost), 0)
    FROM items WHERE NOT is_dead AND standard_cost IS NULL
UNION ALL SELECT 'blank_point', count(*), NULL FROM live_records WHERE reorder_point IS NULL
UNION ALL SELECT 'blank_supplier', count(*), NULL FROM live_records WHERE primary_supplier_id IS NULL
UNION ALL SELECT 'uom_empty', count(*), NULL
    FROM items JOIN incomplete_items USING (item_number) WHERE uom_mismatch AND stock <= 0
UNION ALL SELECT 'open_lines', count(*), coalesce(sum(open_value), 0)
    FROM open_documents WHERE document_type = 'PO'
UNION ALL SELECT 'phantom_lines', count(*), coalesce(sum(open_value), 0)
    FROM open_documents WHERE document_type = 'PO' AND should_close
