-- uses: postings, merges
WITH judged AS (
    SELECT txn_id, coalesce(survivor, item_number) AS canonical_item_number, txn_date, type AS txn_type,
        round(sum(change) OVER (PARTITION BY canonical_item_number ORDER BY txn_id), 6) AS balance_after,
        used IS NOT NULL AND balance_after < 0 AS negative_stock,
        type = 'ADJUST' AND coalesce(reason_code NOT IN ('CYCLE', 'DAMAGE', 'SCRAP', 'RECOUNT', 'RETURN'), true)
            AS bad_reason,
        coalesce(user_id IN ('ASSY1', 'FAB1', 'RECV'), true) AS unnamed_user,
        type = 'RECEIPT' AND coalesce(p.uom <> m.uom, false) AS unconverted_receipt
    FROM postings p LEFT JOIN item_master m USING (item_number) LEFT JOIN merges ON retired = item_number
)
FROM judged WHERE txn_date >= '2026-01-01' AND (negative_stock OR bad_reason OR unnamed_user OR unconverted_receipt)
