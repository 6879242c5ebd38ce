SELECT date_trunc('month', txn_date)::DATE AS month_start,
    CASE WHEN type NOT IN ('ISSUE', 'BACKFLUSH', 'RECEIPT', 'ADJUST') THEN 'bad_type'
        WHEN m.item_number IS NULL THEN 'unknown_item' ELSE 'accepted' END AS outcome,
    count(*) AS postings, sum(abs(qty)) AS total_qty, min(txn_id) AS first_txn_id, max(txn_id) AS last_txn_id
FROM inventory_transactions LEFT JOIN item_master m USING (item_number)
GROUP BY ALL
