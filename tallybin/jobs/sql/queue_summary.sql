-- uses: reorder_queue
SELECT status, row_number() OVER (PARTITION BY status ORDER BY queue_rank)::INT AS place,
    canonical_item_number, available, suggested_qty, count(*) OVER (PARTITION BY status) AS status_items,
    sum(suggested_qty * standard_cost) OVER (PARTITION BY status) AS status_order_value
FROM reorder_queue JOIN item_attributes USING (canonical_item_number)
QUALIFY place <= CASE status WHEN 'ORDER NOW' THEN 16 WHEN 'ORDER SOON' THEN 4 ELSE 2 END
