-- uses: free_text_purchases, open_documents, postings
WITH named AS (
    SELECT unnest([subject, target]) AS number, verdict FROM findings WHERE kind = 'DUPLICATE'
), spend AS (
    SELECT p.qty_ordered * p.unit_price AS amount,
        EXISTS (FROM named WHERE number = item_number) OR probable_item_number IS NOT NULL AS was_split,
        EXISTS (FROM named WHERE number = item_number AND verdict IS DISTINCT FROM 'MERGE')
            OR (probable_item_number IS NOT NULL AND confirmation IS DISTINCT FROM 'confirmed') AS is_split,
        EXISTS (FROM findings WHERE kind = 'SUPPLIER_ALIAS' AND subject = supplier_id) AS on_alias
    FROM purchase_orders p LEFT JOIN free_text_purchases USING (po_id, line)
    WHERE year(p.order_date) = 2025
), recounts AS (
    SELECT last(abs(counted_qty - system_qty) / greatest(system_qty, 1) ORDER BY count_date, count_id) AS gap
    FROM cycle_counts WHERE program = 'CYCLE'
    GROUP BY item_number HAVING min(count_date) <= '2025-12-31' AND max(count_date) > '2025-12-31'
)
SELECT 'single_item' AS measure, sum(if(was_split, 0, amount)) / nullif(sum(amount), 0) AS before_share,
    sum(if(is_split, 0, amount)) / nullif(sum(amount), 0) AS after_share
FROM spend
UNION ALL
SELECT 'single_supplier', sum(if(on_alias, 0, amount)) / nullif(sum(amount), 0), 1 FROM spend
UNION ALL
SELECT 'genuine_on_order', sum(if(should_close, 0, open_value)) / nullif(sum(open_value), 0), 1
FROM open_documents
UNION ALL
SELECT 'known_cause',
    avg((NOT is_vague)::INT) FILTER (txn_date BETWEEN '2024-10-22' AND '2025-10-21'),
    avg((NOT is_vague)::INT) FILTER (txn_date BETWEEN '2025-11-18' AND '2025-12-31')
FROM postings WHERE type = 'ADJUST'
UNION ALL
SELECT 'named_user',
    avg(is_named) FILTER (txn_date BETWEEN '2025-07-24' AND '2025-10-21'),
    avg(is_named) FILTER (txn_date BETWEEN '2025-12-09' AND '2025-12-31')
FROM (SELECT txn_date, if(user_id NOT IN ('ASSY1', 'FAB1', 'RECV'), 1, 0) AS is_named FROM postings)
UNION ALL SELECT 'recount_5', NULL, avg((gap < 0.05)::INT) FROM recounts
UNION ALL SELECT 'recount_10', NULL, avg((gap < 0.10)::INT) FROM recounts
