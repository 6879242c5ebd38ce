-- uses: lead_time_stats, postings
WITH spend AS (
    SELECT sum(coalesce(qty_received, 0) * unit_price) AS amount,
        row_number() OVER (ORDER BY amount DESC) <= count(*) OVER () // 5 AS is_top
    FROM purchase_orders SEMI JOIN live_records USING (item_number)
    GROUP BY item_number
), shares (metric, low, high, share) AS (
    SELECT 'live_items', 55, 65, avg((NOT is_dead)::INT) FROM item_resolution
    UNION ALL SELECT 'blank_fields', 10, 15,
        avg((standard_cost IS NULL OR reorder_point IS NULL OR primary_supplier_id IS NULL)::INT)
        FROM live_records
    UNION ALL SELECT 'misc_class', 10, 14, avg(if(item_class = 'MISC', 1, 0)) FROM live_records
    UNION ALL SELECT 'lead_gap', 55, 75, avg(is_stale::INT)
        FROM lead_time_stats SEMI JOIN live_records USING (item_number)
    UNION ALL SELECT 'spend_top_fifth', 70, 85, sum(if(is_top, amount, 0)) / nullif(sum(amount), 0) FROM spend
    UNION ALL SELECT 'free_text', 10, 14, avg(is_generic::INT) FROM purchase_lines
    UNION ALL SELECT 'old_open_lines', 5, 8, avg((status = 'OPEN')::INT)
        FROM purchase_lines WHERE order_date < '2026-04-01'
    UNION ALL SELECT 'jobs_left_open', 6, 10, avg((status = 'OPEN')::INT)
        FROM production_orders WHERE qty_completed > 0
    UNION ALL SELECT 'peak_weekday', 35, 50, max(n) / sum(n)
        FROM (SELECT count(*) AS n FROM postings WHERE type = 'RECEIPT' GROUP BY isodow(txn_date))
    UNION ALL SELECT 'shared_logins', 60, 85, avg(if(user_id IN ('ASSY1', 'FAB1', 'RECV'), 1, 0))
        FROM postings WHERE is_movement
    UNION ALL SELECT 'adjusted_qty', 15, 25,
        sum(if(type = 'ADJUST', abs(qty), 0)) / nullif(sum(abs(qty)) FILTER (is_movement), 0)
        FROM postings WHERE txn_date < '2025-10-22'
    UNION ALL SELECT 'vague_reasons', 60, 75, avg(is_catch_all::INT)
        FROM postings WHERE type = 'ADJUST' AND txn_date < '2025-10-22'
)
SELECT metric, 100 * share AS percent_value, low::DOUBLE AS low, high::DOUBLE AS high,
    if(round(percent_value, 9) BETWEEN low AND high, 'PASS', 'FAIL') AS status
FROM shares
