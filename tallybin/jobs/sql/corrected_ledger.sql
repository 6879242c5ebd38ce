-- uses: posting_errors, merges
WITH corrected AS (
    SELECT t.txn_id, t.txn_date, date_trunc('week', t.txn_date)::DATE AS txn_week, t.type AS txn_type,
        job_id, reason_code,
        coalesce(w.correct_item_number, t.item_number) AS item_number,
        coalesce(q.correct_qty * sign(t.qty), t.qty) AS qty
    FROM inventory_transactions t
    LEFT JOIN posting_errors w ON w.txn_id = t.txn_id AND w.kind = 'wrong_item'
    LEFT JOIN posting_errors q ON q.txn_id = t.txn_id AND q.kind = 'quantity'
    WHERE t.txn_id NOT IN (SELECT txn_id FROM posting_errors WHERE kind = 'duplicate')
)
SELECT corrected.*, coalesce(survivor, item_number) AS canonical_item_number
FROM corrected LEFT JOIN merges ON retired = item_number
