SELECT 'PO' AS document_type, po_id AS document_id, line, order_date AS document_date,
    qty_ordered - coalesce(qty_received, 0) AS open_qty, greatest(open_qty, 0) * unit_price AS open_value,
    true AS is_flagged, order_date < '2025-10-02' AS should_close
FROM purchase_orders WHERE status = 'OPEN'
UNION ALL
SELECT 'JOB', order_id, 1, due_date, qty_ordered - qty_completed, NULL,
    due_date < '2025-12-31', qty_completed > 0
FROM production_orders WHERE status = 'OPEN'
