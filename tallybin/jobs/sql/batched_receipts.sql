-- uses: findings
SELECT po_id, p.line, item_number, supplier_id, order_date, received_date,
    dayname(received_date) AS posted_weekday, event_date AS arrived_date,
    (received_date - event_date)::INT AS lag_days
FROM purchase_orders p
JOIN findings f ON kind = 'LATE_RECEIPT' AND subject = po_id AND f.line = p.line
