-- uses: bill_paths
SELECT canonical_item_number, sum(qty_ordered * qty_per) AS allocated, count(DISTINCT order_id) AS job_count
FROM production_orders JOIN bill_paths USING (product_number)
WHERE bill = 'recorded' AND release_date <= '2026-06-30' AND coalesce(completed_date > '2026-06-30', true)
GROUP BY ALL
