-- uses: chronic_adjustments
SELECT txn_id, item_number, txn_date, qty, reason_code, user_id, is_catch_all,
    is_write_off AND root_cause IS NOT NULL AS is_unrecorded
FROM postings LEFT JOIN chronic_adjustments USING (item_number)
WHERE type = 'ADJUST' AND (is_catch_all OR is_unrecorded)
