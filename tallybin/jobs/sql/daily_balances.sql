-- uses: postings
SELECT item_number, txn_date, sum(sum(change)) OVER (PARTITION BY item_number ORDER BY txn_date) AS balance
FROM postings
GROUP BY item_number, txn_date
