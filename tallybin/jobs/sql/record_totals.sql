-- Usage and balance of each item number over the whole ledger.
-- uses: postings
SELECT item_number, coalesce(sum(used), 0) AS used, sum(change) AS balance FROM postings GROUP BY ALL
