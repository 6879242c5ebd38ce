-- uses: reorder_schedule, inventory_position, job_allocations, queue_item_details
WITH awaited AS (
    SELECT article AS canonical_item_number, sum(outstanding) AS units
    FROM purchase_lines WHERE status = 'OPEN' AND order_date >= '2026-04-01' AND outstanding > 0
    GROUP BY ALL
), lines AS (
    SELECT s.*, forecast / horizon_days AS d, on_hand_units AS on_hand, coalesce(awaited.units, 0) AS on_order,
        coalesce(j.allocated, 0) AS spoken_for, on_hand + on_order - spoken_for AS available,
        CASE WHEN available <= level THEN 1 WHEN available <= level + 14 * d THEN 2 ELSE 3 END AS urgency
    FROM reorder_schedule s
    JOIN inventory_position USING (canonical_item_number)
    LEFT JOIN awaited USING (canonical_item_number)
    LEFT JOIN job_allocations j USING (canonical_item_number)
    WHERE origin = '2026-06-29'
)
SELECT canonical_item_number,
    row_number() OVER (ORDER BY urgency, round((available - level) / greatest(level, 1), 9), canonical_item_number)
        AS queue_rank,
    ['ORDER NOW', 'ORDER SOON', 'OK'][urgency] AS status,
    on_hand, on_order, spoken_for AS allocated, available, level, safety_stock, reorder_point,
    if(urgency = 3, 0, order_qty * greatest(1, ceil(round((level - available) / order_qty, 9)))) AS suggested_qty,
    (on_hand + on_order) / nullif(d, 0) AS cover_days, supplier_name, flags
FROM lines JOIN queue_item_details USING (canonical_item_number)
