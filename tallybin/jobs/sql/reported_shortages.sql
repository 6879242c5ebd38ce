-- uses: merges, bom_omissions
WITH omitted AS (
    SELECT coalesce(survivor, component_item) FROM bom_omissions LEFT JOIN merges ON retired = component_item
), reports AS (
    SELECT coalesce(survivor, item_number) AS article, job_ids
    FROM shortages LEFT JOIN merges ON retired = item_number
    WHERE year(report_date) = 2025
), grouped AS (
    SELECT *, unnest([if(article IN (FROM omitted), 'omitted', 'other'), 'all']) AS item_group FROM reports
), held AS (
    SELECT item_group, count(*) AS jobs, sum(delay_days) AS days
    FROM (SELECT DISTINCT item_group, unnest(job_ids) AS order_id FROM grouped) JOIN production_orders USING (order_id)
    WHERE delay_days > 0
    GROUP BY item_group
)
SELECT item_group, count(*) AS reports, count(DISTINCT article) AS article_count,
    coalesce(max(jobs), 0) AS held_jobs, coalesce(max(days), 0)::BIGINT AS held_days
FROM grouped LEFT JOIN held USING (item_group)
GROUP BY item_group
