-- uses: bill_paths, item_attributes
WITH origins AS (SELECT greatest(DATE '2026-01-01', DATE '2025-12-29' + 7 * n::INT) AS origin FROM range(27) r(n))
SELECT canonical_item_number, origin, sum(qty_ordered * qty_per) AS booked_units,
    sum(if(release_date <= origin, qty_ordered * qty_per, 0)) AS released_units,
    count(DISTINCT order_id) AS job_count
FROM production_orders
JOIN bill_paths USING (product_number)
JOIN item_attributes USING (canonical_item_number)
JOIN origins ON due_date > origin AND (booked_date <= origin OR release_date <= origin)
WHERE bill = 'recorded' AND due_date - origin <= corrected_lead_days
GROUP BY ALL
