-- uses: decisions
SELECT item_number, item_class, last_updated,
    count(*) FILTER (txn_date BETWEEN '2023-12-31' AND '2025-12-31') AS movements_24m,
    count(txn_id) > 0 AS has_stray_posting,
    if(any_value(verdict) = 'KEPT', 'KEPT', 'DEACTIVATED') AS disposition
FROM item_master
LEFT JOIN inventory_transactions USING (item_number)
LEFT JOIN decisions ON kind = 'DEAD_ITEM' AND subject = item_number
WHERE status = 'ACTIVE'
    AND item_number NOT IN (SELECT item_number FROM purchase_orders WHERE order_date >= '2023-12-31')
GROUP BY 1, 2, 3
HAVING movements_24m <= 1
