-- uses: correction_log, postings
SELECT txn_id, kind, item_number, txn_date, type AS txn_type, qty,
    CASE WHEN kind = 'wrong_item' THEN corrected_to END AS correct_item_number,
    CASE WHEN kind = 'quantity' THEN try_cast(corrected_from AS DOUBLE) END AS logged_qty,
    CASE WHEN kind = 'quantity' THEN try_cast(corrected_to AS DOUBLE) END AS correct_qty,
    CASE kind WHEN 'quantity' THEN correct_qty - logged_qty WHEN 'duplicate' THEN -used END AS usage_delta,
    used IS NOT NULL AS is_usage_posting
FROM correction_log JOIN postings USING (txn_id)
WHERE is_valid
