-- uses: postings
WITH RECURSIVE booked AS (
    SELECT *, row_number() OVER (PARTITION BY item_number ORDER BY count_date, count_id) AS n, (
        SELECT coalesce(sum(change), 0) FROM postings p
        WHERE p.item_number = c.item_number AND txn_date <= count_date
            AND NOT coalesce(type = 'ADJUST' AND reason_code IN ('COUNT', 'CYCLE'), false)
    ) AS ledger_qty
    FROM cycle_counts c
), walked AS (
    SELECT *, 0::DOUBLE AS earlier FROM booked WHERE n = 1
    UNION ALL
    SELECT b.*, w.earlier + (w.counted_qty - (w.ledger_qty + w.earlier))
    FROM walked w JOIN booked b ON b.item_number = w.item_number AND b.n = w.n + 1
)
SELECT count_id, item_number, count_date, ledger_qty, ledger_qty + earlier AS expected_qty,
    counted_qty - expected_qty AS correction_qty,
    CASE WHEN correction_qty <> 0 THEN if(program = 'ANNUAL', 'COUNT', 'CYCLE') END AS reason_code,
    system_qty - expected_qty AS book_gap
FROM walked
