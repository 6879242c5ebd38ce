-- uses: item_attributes
WITH leads AS (
    FROM purchase_lines WHERE received_date IS NOT NULL AND NOT rush AND year(order_date) IN (2024, 2025)
), own AS (
    SELECT article AS canonical_item_number, stddev_samp(lead_days) AS sd
    FROM leads GROUP BY ALL HAVING count(*) >= 4
), classes AS (
    SELECT item_class, stddev_samp(lead_days) AS sd
    FROM leads JOIN item_attributes ON canonical_item_number = article GROUP BY ALL
), posted AS (
    SELECT coalesce(survivor, item_number) AS canonical_item_number,
        sum(if(type = 'BACKFLUSH', used, 0)) FILTER (year(txn_date) = 2025)
            / nullif(sum(used) FILTER (year(txn_date) = 2025), 0) AS scheduled,
        bool_or(job_id LIKE 'SO-%' AND year(txn_date) IN (2024, 2025)) AS for_service
    FROM postings LEFT JOIN merges ON retired = item_number GROUP BY 1
), notice AS (
    SELECT coalesce(median(completed_date - release_date), 0) AS release_days,
        release_days + coalesce(median(release_date - booked_date), 0) AS booked_days
    FROM production_orders WHERE year(due_date) = 2025 AND completed_date IS NOT NULL AND delay_days = 0
), components AS (
    SELECT coalesce(survivor, number)
    FROM (
        SELECT component_item AS number FROM bill_of_materials
        UNION SELECT target FROM findings WHERE kind = 'BOM_CHANGE'
    ) LEFT JOIN merges ON retired = number
)
SELECT canonical_item_number,
    coalesce(own.sd, classes.sd, (SELECT stddev_samp(lead_days) FROM leads), 0) AS lead_sd,
    1 - coalesce(scheduled, 0) AS unscheduled_share,
    (SELECT release_days FROM notice) AS release_days, (SELECT booked_days FROM notice) AS booked_days,
    CASE WHEN canonical_item_number IN (FROM components) THEN 'line'
        WHEN for_service THEN 'service' ELSE 'standard' END AS criticality
FROM item_attributes
LEFT JOIN own USING (canonical_item_number)
LEFT JOIN classes USING (item_class)
LEFT JOIN posted USING (canonical_item_number)
