-- uses: reorder_schedule, corrected_ledger, bill_paths
WITH positions AS (
    SELECT *, date_trunc('month', origin)::DATE AS period, (
        SELECT greatest(0, sum(if(txn_type IN ('RECEIPT', 'ADJUST'), qty, -abs(qty)))) FROM corrected_ledger c
        WHERE c.canonical_item_number = s.canonical_item_number AND txn_date <= origin
    ) + (
        SELECT coalesce(sum(qty_ordered), 0) FROM purchase_lines
        WHERE article = s.canonical_item_number AND status IN ('OPEN', 'CLOSED')
            AND order_date BETWEEN origin - 90 AND origin AND coalesce(received_date > origin, true)
    ) - (
        SELECT coalesce(sum(qty_ordered * qty_per), 0)
        FROM production_orders JOIN bill_paths b USING (product_number)
        WHERE bill = 'recorded' AND b.canonical_item_number = s.canonical_item_number
            AND release_date <= origin AND coalesce(completed_date > origin, true)
    ) AS available
    FROM reorder_schedule s
), statuses AS (
    SELECT period, origin, unnest(['ORDER NOW', 'ORDER SOON', 'OK']) AS status,
        CASE WHEN available <= level THEN 'ORDER NOW'
            WHEN available <= level + 14 * (forecast / horizon_days) THEN 'ORDER SOON' ELSE 'OK' END AS found
    FROM positions
)
SELECT period, status, count(*) FILTER (found = status) AS item_weeks, count(DISTINCT origin)::INT AS origins,
    item_weeks / origins AS mean_items
FROM statuses
GROUP BY 1, 2
