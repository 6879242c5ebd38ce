-- uses: postings, live_records
WITH totals AS (
    SELECT canonical_item_number, round(sum(change), 9) + 0 AS balance, count(*) AS postings,
        max(txn_date) AS last_txn_date
    FROM postings JOIN live_records USING (item_number)
    GROUP BY ALL
)
SELECT totals.*, reorder_point,
    CASE WHEN balance < 0 THEN 'NEGATIVE' WHEN reorder_point IS NULL THEN 'NO POINT'
        WHEN balance <= reorder_point THEN 'REORDER' ELSE 'OK' END AS alert
FROM totals LEFT JOIN item_master ON item_number = canonical_item_number
