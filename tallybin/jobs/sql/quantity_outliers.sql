-- uses: postings
WITH centred AS (
    SELECT txn_id, item_number, type AS txn_type, qty,
        median(abs(qty)) OVER (PARTITION BY item_number, type) AS median_qty
    FROM postings WHERE is_movement
), spread AS (
    SELECT *, median(abs(abs(qty) - median_qty)) OVER (PARTITION BY item_number, txn_type) AS mad FROM centred
)
SELECT *, 0.6745 * (abs(qty) - median_qty) / greatest(mad, 1) AS score FROM spread WHERE abs(score) > 3.5
