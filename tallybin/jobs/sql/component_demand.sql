-- uses: bill_paths
SELECT canonical_item_number, date_trunc('month', completed_date)::DATE AS month_start,
    sum(qty_completed * qty_per) AS units, count(DISTINCT order_id) AS job_count
FROM production_orders JOIN bill_paths USING (product_number)
WHERE bill = 'recorded' AND completed_date IS NOT NULL AND qty_completed > 0
GROUP BY ALL
