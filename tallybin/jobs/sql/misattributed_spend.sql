-- uses: free_text_purchases
WITH aliases AS (FROM findings WHERE kind = 'SUPPLIER_ALIAS' AND target IS NOT NULL),
generic AS (
    SELECT confirmation, qty_ordered * unit_price AS value FROM free_text_purchases WHERE year(order_date) = 2025
), received AS (
    SELECT supplier_id, coalesce(qty_received, 0) * unit_price AS value
    FROM purchase_orders WHERE year(order_date) = 2025 AND received_date IS NOT NULL
)
SELECT 'generic' AS measure, count(*) AS line_count, coalesce(sum(value), 0) AS spend FROM generic
UNION ALL SELECT 'generic_confirmed', count(*), coalesce(sum(value), 0)
    FROM generic WHERE confirmation = 'confirmed'
UNION ALL SELECT 'received', count(*), coalesce(sum(value), 0) FROM received
UNION ALL SELECT 'alias', count(*), coalesce(sum(value), 0)
    FROM received WHERE supplier_id IN (SELECT subject FROM aliases)
UNION ALL SELECT 'fragmented', count(*), coalesce(sum(value), 0)
    FROM received WHERE supplier_id IN (SELECT unnest([subject, target]) FROM aliases)
