-- uses: reorder_schedule, year_usage
WITH latest AS (
    SELECT *, forecast / horizon_days AS d FROM reorder_schedule WHERE origin = '2026-06-29' AND d > 0
)
SELECT abc, count(*) AS item_count, count(d) AS forecast_items,
    median(order_qty / d) AS median_lot_days, median(safety_stock / d) AS median_safety_days,
    median(value) AS median_value, quantile_cont(value, 0.10) AS p10_value, median(standard_cost) AS median_cost
FROM year_usage LEFT JOIN latest USING (canonical_item_number)
GROUP BY ALL
