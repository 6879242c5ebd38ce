WITH sizes(table_name, row_count, low, high) AS (
    SELECT 'inventory_transactions', count(*), 150000::BIGINT, 260000::BIGINT FROM inventory_transactions
    UNION ALL SELECT 'purchase_orders', count(*), 15000, 40000 FROM purchase_orders
    UNION ALL SELECT 'production_orders', count(*), 5000, 7500 FROM production_orders
    UNION ALL SELECT 'service_orders', count(*), 3500, 5500 FROM service_orders
)
SELECT *, if(row_count BETWEEN low AND high, 'PASS', 'FAIL') AS status
FROM sizes
