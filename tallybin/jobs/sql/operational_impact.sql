-- uses: stockout_episodes, lead_time_stats, parameter_recommendations, bom_omissions
WITH jobs AS (FROM production_orders WHERE year(due_date) = 2025),
regular AS (FROM purchase_lines WHERE NOT rush AND NOT is_generic AND year(order_date) = 2025),
shortages AS (FROM stockout_episodes WHERE scenario = 'as_is' AND year(start_date) = 2025),
stale_products AS (
    SELECT product_number
    FROM (FROM bill_of_materials UNION ALL BY NAME FROM bom_omissions)
    JOIN lead_time_stats ON item_number = component_item WHERE is_stale
)
SELECT 'jobs' AS metric, count(*)::DOUBLE AS metric_value FROM jobs
UNION ALL SELECT 'held_jobs', count(*) FROM jobs WHERE delay_days > 0
UNION ALL SELECT 'held_days', coalesce(sum(delay_days), 0) FROM jobs WHERE delay_days > 0
UNION ALL SELECT 'held_days_median', coalesce(median(delay_days), 0) FROM jobs WHERE delay_days > 0
UNION ALL SELECT 'late_jobs', count(*) FROM jobs WHERE completed_date > due_date
UNION ALL SELECT 'late_for_material', count(*) FROM jobs WHERE completed_date > due_date AND delay_days > 0
UNION ALL SELECT 'jobs_on_stale_lead', count(*) FROM jobs WHERE product_number IN (FROM stale_products)
UNION ALL SELECT 'regular_lines', count(*) FROM regular
UNION ALL SELECT 'lines_on_stale_point', count(*)
    FROM regular JOIN parameter_recommendations USING (item_number) WHERE is_stale
UNION ALL SELECT 'short_items', count(DISTINCT item_number) FROM shortages
UNION ALL SELECT 'shortages_' || cause, count(item_number)
    FROM (SELECT unnest(['phantom_on_order', 'stale_lead_time', 'unrecorded_consumption', 'other']) AS cause)
    LEFT JOIN shortages USING (cause) GROUP BY cause
