-- uses: corrected_ledger, flat_bom, purchase_lines
WITH documents (document_type, document_id, item_number, qty) AS (
    SELECT 'JOB', order_id, component_item, qty_completed * qty_per_unit
    FROM production_orders JOIN flat_bom USING (product_number) WHERE completed_date IS NOT NULL
    UNION ALL SELECT 'SO', order_id, item_number, qty FROM service_orders WHERE ship_date IS NOT NULL
    UNION ALL SELECT 'PO', po_id, item_number, coalesce(qty_received, 0)
    FROM purchase_lines WHERE received_date IS NOT NULL AND NOT is_generic
), expected AS (
    SELECT document_type, document_id, coalesce(survivor, item_number) AS canonical_item_number, sum(qty) AS wanted
    FROM documents LEFT JOIN merges ON retired = item_number GROUP BY ALL
), posted AS (
    SELECT regexp_extract(job_id, '^(JOB|SO|PO)-', 1) AS document_type, job_id AS document_id, canonical_item_number,
        sum(if(txn_type = 'RECEIPT', qty, abs(qty))) AS moved, count(*) AS entries
    FROM corrected_ledger
    WHERE document_type IN ('JOB', 'SO') AND txn_type IN ('ISSUE', 'BACKFLUSH')
        OR document_type = 'PO' AND txn_type = 'RECEIPT'
    GROUP BY ALL
)
SELECT document_type, document_id, canonical_item_number, coalesce(wanted, 0) AS expected_qty,
    coalesce(moved, 0) AS posted_qty, coalesce(entries, 0) AS postings, round(posted_qty - expected_qty, 6) AS gap_qty,
    CASE WHEN gap_qty = 0 THEN 'matched' WHEN entries IS NULL THEN 'unposted' WHEN wanted IS NULL THEN 'unexpected'
        WHEN gap_qty < 0 THEN 'under' ELSE 'over' END AS outcome
FROM expected FULL JOIN posted USING (document_type, document_id, canonical_item_number)
