-- uses: duplicate_items
FROM (
    SELECT po_id, line, item_number, order_date, qty_ordered, (
        SELECT coalesce(sum(change), 0) FROM postings JOIN duplicate_items sibling USING (item_number)
        WHERE sibling.canonical_item_number = d.canonical_item_number
            AND sibling.item_number <> d.item_number AND txn_date <= order_date
    ) AS sibling_stock, qty_ordered * unit_price AS line_value
    FROM purchase_orders JOIN duplicate_items d USING (item_number)
    WHERE NOT rush AND year(order_date) = 2025
)
WHERE sibling_stock >= qty_ordered
