-- uses: corrected_ledger
SELECT date_trunc('month', t.txn_date)::DATE AS txn_month, count(*) AS postings,
    count(*) FILTER (c.txn_id IS NULL) AS reversed,
    count(*) FILTER (c.item_number <> t.item_number) AS repointed,
    count(*) FILTER (c.qty <> t.qty) AS requantified
FROM inventory_transactions t LEFT JOIN corrected_ledger c ON c.txn_id = t.txn_id
GROUP BY ALL
