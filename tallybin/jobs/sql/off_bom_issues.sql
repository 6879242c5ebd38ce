-- uses: bill_paths, postings
SELECT txn_id, item_number, job_id, product_number, txn_date, qty
FROM postings
JOIN production_orders j ON order_id = job_id
LEFT JOIN merges ON retired = item_number
ANTI JOIN bill_paths b ON bill = 'recorded' AND b.product_number = j.product_number
    AND b.canonical_item_number = coalesce(survivor, item_number)
WHERE used IS NOT NULL
