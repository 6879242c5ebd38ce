-- uses: stream_duplicate_postings
SELECT txn_id, p.item_number, type AS txn_type, qty, p.txn_date, gap_days,
    txn_id IN (SELECT txn_id FROM posting_corrections WHERE correction = 'duplicate posting reversed')
        AS is_confirmed
FROM postings p JOIN stream_duplicate_postings USING (txn_id)
