-- uses: stockout_episodes, bill_paths
WITH shortages AS (
    SELECT e.* REPLACE (unnest([cause, 'all']) AS cause), coalesce(survivor, item_number) AS article
    FROM stockout_episodes e LEFT JOIN merges ON retired = item_number
    WHERE scenario = 'as_is' AND year(start_date) = 2025
), explained AS (
    SELECT DISTINCT cause, order_id
    FROM production_orders
    JOIN bill_paths USING (product_number)
    JOIN shortages ON article = canonical_item_number AND release_date BETWEEN start_date AND end_date
    WHERE bill = 'full' AND delay_days > 0
), held AS (
    SELECT cause, count(*) AS jobs FROM explained GROUP BY cause
)
SELECT cause, count(*) AS episodes, count(DISTINCT item_number) AS item_count,
    sum(days_short)::BIGINT AS days_short, sum(unmet_units) AS unmet_units, coalesce(max(jobs), 0) AS held_jobs
FROM shortages LEFT JOIN held USING (cause)
GROUP BY cause
UNION ALL
SELECT 'untracked', 0, 0, 0, 0, count(*)
FROM production_orders ANTI JOIN explained USING (order_id)
WHERE delay_days > 0 AND year(release_date) = 2025
