-- uses: posting_errors, batched_receipts, item_costs
WITH events (kind, item_number, units, lag) AS (
    SELECT kind, item_number, if(kind = 'quantity', abs(qty) - correct_qty, abs(qty)), NULL::INT
        FROM posting_errors WHERE year(txn_date) = 2025
    UNION ALL SELECT if(verdict = 'BACKFLUSH', 'unrecorded_backflush', 'unrecorded_other'), subject, amount, NULL
        FROM findings WHERE kind = 'UNRECORDED' AND amount > 0 AND year(event_date) = 2025
    UNION ALL SELECT 'late_receipt', item_number, NULL, lag_days
        FROM batched_receipts WHERE year(arrived_date) = 2025 AND lag_days IS NOT NULL
    UNION ALL SELECT unnest([
        'wrong_item', 'duplicate', 'quantity', 'unrecorded_backflush', 'unrecorded_other', 'late_receipt'
    ]), NULL, NULL, NULL
)
SELECT kind, count(item_number) AS row_count, count(DISTINCT item_number) AS item_count,
    if(kind = 'late_receipt', NULL, coalesce(sum(units * unit_cost), 0)) AS amount,
    avg(lag) AS mean_lag_days, max(lag) AS max_lag_days
FROM events LEFT JOIN item_costs USING (item_number)
GROUP BY kind
