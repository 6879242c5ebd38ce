-- uses: bill_paths
SELECT order_id, canonical_item_number,
    qty_completed * sum(qty_per) FILTER (bill = 'full') AS required_qty,
    if(completed_date > '2025-12-31', required_qty, qty_completed * sum(if(bill = 'recorded', qty_per, 0)))
        AS recorded_qty,
    greatest(0, required_qty - recorded_qty) AS unrecorded_qty
FROM production_orders JOIN bill_paths USING (product_number)
WHERE completed_date IS NOT NULL AND qty_completed > 0
GROUP BY order_id, canonical_item_number, qty_completed, completed_date
HAVING required_qty IS NOT NULL
