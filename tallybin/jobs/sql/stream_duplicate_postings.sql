-- uses: postings
SELECT txn_id, lag(txn_id) OVER same AS previous_txn_id, item_number, txn_date,
    (txn_date - lag(txn_date) OVER same)::INT AS gap_days
FROM postings WHERE is_movement
WINDOW same AS (PARTITION BY item_number, type, qty, job_id, location, user_id ORDER BY txn_date, txn_time, txn_id)
QUALIFY gap_days <= 1
